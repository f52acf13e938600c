"""Small hand-built inputs with answers worked out by hand.

All rows are invented for the tests.
"""

import datetime as dt
import glob

import pyarrow.parquet as pq

RECORD_SCHEMA = (
    "aid long, sid long, cid long, outcome string, activity_value double, activity_name string, "
    "target_accession string, batch_id long, line_no long, retrieved_at timestamp"
)

# (seq, cid, aid, outcome): replicates that agree, disagree, and carry odd labels.
REPLICATES = [
    (1, 11, 100, "Active"),
    (2, 11, 100, "Inactive"),
    (3, 11, 200, "Active"),
    (4, 11, 200, "Inactive"),
    (5, 11, 300, "Probe"),
    (6, 22, 100, "Active"),
    (7, 22, 100, "Active"),
    (8, 22, 200, "Inactive"),
    (9, 22, 200, "Inconclusive"),
    (10, 22, 300, "Active"),
    (11, 22, 300, "Probe"),
    (12, 33, 100, "Inactive"),
    (13, 33, 200, "Active"),
    (14, 33, 200, None),
    (15, 33, 400, "Unspecified"),
    (16, 44, 400, "Inactive"),
]


def records_df(spark, rows=REPLICATES, extra=()):
    """Records in delivery order: one file, lines numbered by ``seq``."""
    t = dt.datetime(2025, 1, 1)
    data = [(aid, 1000 + seq, cid, out, None, None, None, 1, seq, t) for seq, cid, aid, out in list(rows) + list(extra)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def roster_df(spark, entries, id_type="cid", list_id=1):
    return spark.createDataFrame(
        [(list_id, i + 1, e, id_type) for i, e in enumerate(entries)],
        "list_id long, pos long, identifier string, id_type string",
    )


def as_map(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def in_file_order(path):
    """Rows of a Parquet folder as dicts, file after file."""
    return [row for part in sorted(glob.glob(f"{path}/part-*")) for row in pq.ParquetFile(part).read().to_pylist()]
