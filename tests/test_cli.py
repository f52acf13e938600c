"""The command line on roster files (identifiers invented for the test)."""

import os

import datetime as dt

from assay_matrix import cli
from tests.fixtures import RECORD_SCHEMA, REPLICATES


def test_bulk_command_writes_extract_and_matrix(spark, tmp_dir):
    tables = os.path.join(tmp_dir, "tables")
    t = dt.datetime(2025, 1, 1)
    rows = [(aid, seq, cid, out, None, None, None, 1, seq, t) for seq, cid, aid, out in REPLICATES]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(tables, "assay_results.parquet"))
    roster = os.path.join(tmp_dir, "cids.txt")
    with open(roster, "w") as fh:
        fh.write("33\n99\n 11\n33\n")
    out = os.path.join(tmp_dir, "out")
    assert cli.main(["bulk", "--tables", tables, "--roster", roster, "--out", out, "--min-actives", "2"]) == 0
    extract = spark.read.option("header", "true").csv(os.path.join(out, "extract"))
    assert extract.count() == 9
    wide = spark.read.text(os.path.join(out, "matrix"))
    lines = sorted(r["value"] for r in wide.collect())
    assert "identifier,200" in lines and len(lines) == 5
