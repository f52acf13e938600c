"""Bulk cells kept in a stored table, to which delivery files are added one (or several) at a time.

The table remembers which delivery files (``batch_id``) it has applied, in
the same epoch as the cells they changed, so a file delivered again is
skipped and a restarted merge resumes from the last committed epoch. Every
combining rule is a maximum (value, any-active, last file, update time), so
the order in which files are merged does not change the table, and a merge
writes the new files' cells without reading those stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.functions.codes import inclusive_code
from assay_matrix.session import checkpoint_root
from assay_matrix.streaming.store import EpochTable

CELLS_SCHEMA = "cid long, aid long, value double, any_active boolean, last_file long, updated_at timestamp"
# ``cells_run`` names the run of cells that holds the file's records.
FILES_SCHEMA = "batch_id long, cells_run string"


def combine_cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cid", "aid").agg(
        F.max("value").alias("value"), F.bool_or("any_active").alias("any_active"),
        F.max("last_file").alias("last_file"), F.max("updated_at").alias("updated_at"),
    )


class FileCellTable:
    def __init__(self, spark: SparkSession, path: str):
        base = path.rstrip("/")
        self.cells = EpochTable(spark, f"{base}/cells", ("cid", "aid"), CELLS_SCHEMA, combine_cells)
        self.files = EpochTable(spark, f"{base}/files", ("batch_id",), FILES_SCHEMA)

    def applied_files(self) -> DataFrame:
        return self.files.current().select("batch_id")

    def _cells(self) -> DataFrame:
        """Cells of the runs that the file lists name; cells of an unfinished merge have none."""
        named = self.files.history().select("_epoch", "cells_run").distinct().collect()
        return self.cells.current(chosen={r["_epoch"]: r["cells_run"] for r in named})

    def current(self) -> DataFrame:
        return self._cells()

    def apply(self, records: DataFrame) -> int:
        """Merge the records of files not applied yet; returns the epoch written (or -1)."""
        last = self.files.last_epoch()
        checkpoint_root(records.sparkSession)
        needed = records.select("batch_id", "cid", "aid", "outcome", "retrieved_at")
        # Read once: the new records give both the cells and the file list.
        pending = needed.join(self.applied_files(), "batch_id", "left_anti").checkpoint()
        new_files = pending.select("batch_id").distinct()
        if new_files.isEmpty():
            return -1
        code = inclusive_code("outcome")
        fresh = combine_cells(
            pending.filter(F.col("cid").isNotNull()).select(
                "cid", "aid", code.cast("double").alias("value"), (code == 1).alias("any_active"),
                F.col("batch_id").alias("last_file"), F.col("retrieved_at").alias("updated_at"),
            )
        )
        epoch = last + 1
        # Cells first, files second: the merge counts once its file list,
        # which names the run of cells, is written.
        run = self.cells.write_epoch(fresh, epoch)
        self.files.write_epoch(new_files.withColumn("cells_run", F.lit(run)), epoch)
        return epoch
