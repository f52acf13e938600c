"""Remove lines that many sites share: menus, notices, licence texts.

How widely a line is spread is the number of distinct sites showing it. Each
task keeps a HyperLogLog sketch per line, and merged sketches estimate the
spread however often the line occurs. Lines whose estimate lies near the
limit are counted exactly, so that no error of a sketch decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.llm.documents import documents, stored
from assay_matrix.llm.group_join import join_groups

SITES = 10
# Sketches of 2^12 registers err by under 2 % two times in three; lines
# estimated within this share of the limit are counted.
SKETCH_BITS = 12
MARGIN = 0.1


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c")) == ""


def shared_lines(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """Hashes (``line``) of the non-blank lines that at least ``sites`` distinct sites show, and how many rows hold each (``n``)."""
    lines = _hashed_lines(docs, F.col(site).alias("site"))
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("spread"), F.count(F.lit(1)).alias("n")
    )
    wide = stored(estimates.filter(F.col("spread") >= sites * (1 - MARGIN)))
    near = wide.filter(F.col("spread") <= sites * (1 + MARGIN)).select("line", "n")
    pairs = join_groups(lines, near, "line").distinct()
    counted = pairs.groupBy("line", "n").agg(F.count("site").alias("spread")).filter(F.col("spread") >= sites)
    return wide.filter(F.col("spread") > sites * (1 + MARGIN)).select("line", "n").unionByName(counted.select("line", "n"))


def _hashed_lines(docs: DataFrame, column: Column) -> DataFrame:
    lines = docs.select(column, F.explode(F.array_distinct(_lines())).alias("line"))
    return lines.filter(~_is_blank(F.col("line"))).withColumn("line", F.xxhash64("line"))


def drop_shared_lines(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    Lines end at line feeds and are compared exactly; those of white space alone stay. A row
    without a site adds nothing to a line's spread but is cleaned like any
    other. An absent text becomes an empty one.
    """
    shared = stored(shared_lines(docs, site, sites))
    found = join_groups(_hashed_lines(docs, F.col("doc_id").alias("id")), shared, "line").groupBy("id").agg(F.collect_set("line").alias("shared"))
    # The columns travel as one, so that none can clash with those used here.
    rows = docs.drop("n_lines", "n_removed").select(F.struct("*").alias("row"), _lines().alias("lines"))
    gone = F.coalesce("shared", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(gone, F.xxhash64(line)) | _is_blank(line))
    return (
        rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
        .select("row", "lines", F.when(F.col("shared").isNull(), F.col("lines")).otherwise(kept).alias("kept"))
        .withColumn("row", F.col("row").withField("text", F.array_join("kept", "\n")))
        .select("row.*", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_removed"))
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document without the lines that ten or more sources share."""
    return drop_shared_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")
