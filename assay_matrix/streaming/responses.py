"""Streaming classification of stored lookup responses as they arrive.

Two queries share the response stream: malformed responses go to a
quarantine folder (an append-only file sink, exactly once), and the latest
response per list, trimmed identifier and attempt goes to a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.functions.text import clean_text
from assay_matrix.sources import responses as rs
from assay_matrix.streaming.store import EpochTable, append_stream

RESPONSE_SCHEMA = (
    "request_id long, list_id long, identifier string, namespace string, attempt int, status int, "
    "body string, fetched_at timestamp"
)
EFFECTIVE_SCHEMA = "list_id long, identifier string, attempt int, latest struct<fetched_at: timestamp, request_id: long, class: string>"


def response_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 10) -> DataFrame:
    return spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _classify_rows(stream: DataFrame) -> DataFrame:
    meta = stream.select(
        "request_id", "list_id", clean_text("identifier").alias("identifier"), "attempt", "fetched_at", "status", "body"
    )
    return meta.mapInPandas(_classify_batches, "request_id long, list_id long, identifier string, attempt int, fetched_at timestamp, class string, detail string")


def _classify_batches(batches):
    import pandas as pd

    for b in batches:
        parsed = [rs.parse_body(s, t) for s, t in zip(b["status"].tolist(), b["body"].tolist())]
        yield pd.DataFrame(
            {
                "request_id": b["request_id"].values,
                "list_id": b["list_id"].values,
                "identifier": b["identifier"].values,
                "attempt": b["attempt"].values,
                "fetched_at": b["fetched_at"].values,
                "class": [p[0] for p in parsed],
                "detail": [p[1] for p in parsed],
            }
        )


def combine_effective(rows: DataFrame) -> DataFrame:
    """The latest response counts; of several at one time, the one with the highest ``request_id``."""
    return rows.groupBy("list_id", "identifier", "attempt").agg(F.max("latest").alias("latest"))


def run_response_status(
    spark: SparkSession, source: str, store_path: str, quarantine_path: str, checkpoint: str, max_files_per_trigger: int = 10
) -> EpochTable:
    """Classify arriving responses; quarantine malformed ones; keep the effective response."""
    classified = _classify_rows(response_stream(spark, source, max_files_per_trigger))
    bad = classified.filter(F.col("class") == rs.MALFORMED).select("request_id", "list_id", "identifier", "attempt", "detail")
    q = (
        bad.writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    table = EpochTable(
        spark, store_path, ("list_id", "identifier", "attempt"), EFFECTIVE_SCHEMA, combine_effective,
        lambda t: t.select("list_id", "identifier", "attempt", "latest.request_id", "latest.class"),
    )
    latest = F.struct("fetched_at", "request_id", "class").alias("latest")
    append_stream(classified.select("list_id", "identifier", "attempt", latest), table, f"{checkpoint.rstrip('/')}/effective")
    return table
