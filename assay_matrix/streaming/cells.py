"""Streaming cells and assay counts over arriving delivery files.

Final states equal the batch jobs over all rows read: bulk cells (maximum
inclusive code and any-active), consensus cells (shared strict code, else 0,
with the record count) and per-assay active-compound counts. Each micro-batch
adds a small summary of its own records to the stored table, and summaries are
combined when the table is read; no query holds cells in memory. Late and
repeated files need no special handling: maximum, minimum and the any flag
are order-insensitive, and a repeated file's rows are rows of the dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.functions.codes import inclusive_code, strict_code
from assay_matrix.streaming.store import EpochTable, append_stream

RECORD_SCHEMA = (
    "aid long, sid long, cid long, outcome string, activity_value double, activity_name string, "
    "target_accession string, batch_id long, line_no long, retrieved_at timestamp"
)
BULK_CELLS_SCHEMA = "cid long, aid long, value double, any_active boolean"
CONSENSUS_CELLS_SCHEMA = "cid long, aid long, lowest int, highest int, n_records long"
ACTIVE_COMPOUNDS_SCHEMA = "aid long, cid long, active boolean"


def delivery_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Result records from delivery files (Parquet) as they land in ``folder``."""
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def _coded(stream: DataFrame, *columns) -> DataFrame:
    return stream.filter(F.col("cid").isNotNull()).select("cid", "aid", *columns)


def combine_bulk_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cid", "aid").agg(F.max("value").alias("value"), F.bool_or("any_active").alias("any_active"))


def run_bulk_cells(spark, source, store_path, checkpoint, max_files_per_trigger=100, available_now=True) -> EpochTable:
    """``cid, aid, value, any_active``: each pair's maximum code and whether a record was active."""
    code = inclusive_code("outcome")
    rows = _coded(delivery_stream(spark, source, max_files_per_trigger), code.cast("double").alias("value"), (code == 1).alias("any_active"))
    table = EpochTable(spark, store_path, ("cid", "aid"), BULK_CELLS_SCHEMA, combine_bulk_cells)
    append_stream(rows, table, checkpoint, available_now)
    return table


def combine_consensus_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cid", "aid").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.sum("n_records").alias("n_records")
    )


def run_consensus_cells(spark, source, store_path, checkpoint, max_files_per_trigger=100, available_now=True) -> EpochTable:
    """``cid, aid, value, n_records``: the strict code that a pair's records share, else 0."""
    code = strict_code("outcome").cast("int")
    rows = _coded(
        delivery_stream(spark, source, max_files_per_trigger), code.alias("lowest"), code.alias("highest"), F.lit(1).cast("long").alias("n_records")
    )
    value = F.when(F.col("lowest") == F.col("highest"), F.col("lowest")).otherwise(0).alias("value")
    table = EpochTable(
        spark, store_path, ("cid", "aid"), CONSENSUS_CELLS_SCHEMA, combine_consensus_cells, lambda t: t.select("cid", "aid", value, "n_records")
    )
    append_stream(rows, table, checkpoint, available_now)
    return table


def combine_active_compounds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("aid", "cid").agg(F.bool_or("active").alias("active"))


def run_active_counts(spark, source, store_path, checkpoint, max_files_per_trigger=100, available_now=True) -> EpochTable:
    """``aid, n_active``: compounds with an active record, 0 when there are none."""
    rows = _coded(delivery_stream(spark, source, max_files_per_trigger), (inclusive_code("outcome") == 1).alias("active"))
    table = EpochTable(
        spark, store_path, ("aid", "cid"), ACTIVE_COMPOUNDS_SCHEMA, combine_active_compounds,
        lambda t: t.groupBy("aid").agg(F.count_if("active").alias("n_active")),
    )
    append_stream(rows.select("aid", "cid", "active"), table, checkpoint, available_now)
    return table
