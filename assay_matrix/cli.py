"""Command line for the two profiling jobs and the assay property lookup.

    python -m assay_matrix.cli bulk --tables DIR --roster FILE --out DIR [--min-actives 10]
        [--restrict-aids 1,2,3] [--reducer max]
    python -m assay_matrix.cli consensus --tables DIR --roster FILE --id-type CASRN --out DIR
        [--min-actives 10]
    python -m assay_matrix.cli property --tables DIR --name Name [--aid 1]

``--tables`` is a folder of the stored tables (``<name>.parquet``). A bulk
roster lists one compound id per line; a consensus roster holds identifiers
in the first column of a headerless CSV. Roster paths may be folders of
files laid out as ``list_id=<n>/...`` to run many lists at once.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from assay_matrix.operators import metadata
from assay_matrix.plans import runs
from assay_matrix.session import build_session
from assay_matrix.sources import files
from assay_matrix.sources.tables import assay_docs, records, synonyms


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="assay_matrix", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("bulk", help="compound-id roster to the bulk matrix")
    b.add_argument("--tables", required=True)
    b.add_argument("--roster", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--min-actives", type=int, default=0)
    b.add_argument("--restrict-aids", default=None, help="comma-separated assay ids")
    b.add_argument("--reducer", default="max")
    c = sub.add_parser("consensus", help="roster of any identifier type to the consensus matrix")
    c.add_argument("--tables", required=True)
    c.add_argument("--roster", required=True)
    c.add_argument("--id-type", required=True, help="CID, InChIKey, Canonical SMILES or CASRN")
    c.add_argument("--out", required=True)
    c.add_argument("--min-actives", type=int, default=0)
    q = sub.add_parser("property", help="texts of an assay summary property")
    q.add_argument("--tables", required=True)
    q.add_argument("--name", required=True)
    q.add_argument("--aid", type=int, default=None)
    args = p.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "bulk":
        entries = files.read_roster(spark, args.roster, "text", id_type="cid")
        aids = args.restrict_aids.split(",") if args.restrict_aids else None
        out = runs.run_bulk_profile(
            entries, records(spark, args.tables), args.out, args.min_actives, aids, args.reducer, strict_types=True
        )
        print(f"wrote {out.count()} matrix cells to {args.out}")
    elif args.job == "consensus":
        entries = files.read_roster(spark, args.roster, "csv", id_type=args.id_type)
        out = runs.run_consensus_profile(
            entries, synonyms(spark, args.tables), records(spark, args.tables), args.out, args.min_actives
        )
        print(f"wrote {out.count()} matrix cells to {args.out}")
    else:
        docs = assay_docs(spark, args.tables)
        if args.aid is not None:
            docs = docs.filter(F.col("aid") == args.aid)
        for r in metadata.assay_property(docs, [args.name]).orderBy("aid").toLocalIterator():
            print(r["aid"], list(r["texts"]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
