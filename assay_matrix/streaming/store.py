"""A stored, keyed table that grows one epoch at a time.

Each epoch writes only what is new: ``<path>/epoch=<n>/run=<id>/`` (Parquet,
committed by Spark with a ``_SUCCESS`` marker). Readers combine a key's rows
from all epochs, by the rule given or by taking the latest one; so adding an
epoch never reads the table, and costs the same however large it is. Writing an epoch again (a replayed micro-batch) adds a new
run folder with the same rows; readers use one committed run per epoch, so
replays are harmless, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochTable:
    """``combine`` makes one row per key from any rows of the table; ``result`` is what ``current`` shows of those."""

    def __init__(
        self, spark: SparkSession, path: str, keys: tuple[str, ...], schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None, result: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self.schema = schema
        self.combine = combine
        self.result = result

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _runs(self, kind: str) -> dict[int, dict[str, str]]:
        """Committed runs by number and name."""
        fs, jvm = self._fs()
        runs: dict[int, dict[str, str]] = {}
        for st in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}=*/run=*/_SUCCESS")) or []:
            run_dir = st.getPath().getParent()
            number = int(run_dir.getParent().getName().split("=", 1)[1])
            runs.setdefault(number, {})[run_dir.getName().split("=", 1)[1]] = run_dir.toString()
        return runs

    def committed(self, chosen: dict[int, str] | None = None) -> dict[int, str]:
        """Committed epochs and one run folder each; the run ``chosen`` names, where it names any."""
        runs = self._runs("epoch")
        if chosen is not None:
            return {e: runs[e][run] for e, run in chosen.items() if run in runs.get(e, ())}
        return {e: min(named.values()) for e, named in runs.items()}

    def snapshots(self) -> dict[int, str]:
        """Copies of the whole table (written by ``compact``), by the last epoch they cover."""
        return {e: min(named.values()) for e, named in self._runs("snapshot").items()}

    def compact(self) -> int:
        """Write the current table as a snapshot of all epochs so far; returns the last one.

        Readers then start from the latest snapshot, so the cost of reading
        no longer grows with the number of epochs before it. Snapshots lie
        beside the epochs, whose numbering goes on as if there were none.
        """
        last = self.last_epoch()
        if last >= 0:
            self._combined(last).write.mode("errorifexists").parquet(f"{self.path}/snapshot={last}/run={uuid.uuid4().hex}")
        return last

    def last_epoch(self) -> int:
        c = self.committed()
        return max(c) if c else -1

    def write_epoch(self, df: DataFrame, epoch: int) -> str:
        """Write changed rows as ``epoch``; returns the name of the run."""
        run = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.path}/epoch={int(epoch)}/run={run}")
        return run

    def history(self, max_epoch: int | None = None, chosen: dict[int, str] | None = None) -> DataFrame:
        """Every committed row with its ``_epoch`` (one scan over all committed runs)."""
        within = lambda runs: {e: p for e, p in runs.items() if max_epoch is None or e <= max_epoch}
        runs, snapshots = within(self.committed(chosen)), within(self.snapshots())
        paths = [p for e, p in sorted(runs.items()) if not snapshots or e > max(snapshots)]
        if snapshots:
            paths.append(snapshots[max(snapshots)])
        if not paths:
            return self.spark.createDataFrame([], f"{self.schema}, _epoch long")
        df = self.spark.read.schema(self.schema).parquet(*paths)
        epoch = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:epoch|snapshot)=([0-9]+)/run=", 1).cast("long")
        return df.select("*", epoch.alias("_epoch"))

    def _combined(self, max_epoch: int | None = None, chosen: dict[int, str] | None = None) -> DataFrame:
        h = self.history(max_epoch, chosen)
        if self.combine:
            return self.combine(h)
        values = [c for c in self.spark.createDataFrame([], self.schema).columns if c not in self.keys]
        latest = h.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self, max_epoch: int | None = None, chosen: dict[int, str] | None = None) -> DataFrame:
        """The table as of the highest committed epoch (up to ``max_epoch``)."""
        return self.result(self._combined(max_epoch, chosen))


def append_stream(rows: DataFrame, table: EpochTable, checkpoint: str, available_now: bool = True, max_wait: float | None = None):
    """Run a streaming query whose micro-batches each add an epoch to ``table``, combined within the batch.

    The query keeps no state: what earlier batches held is in the table. With
    ``available_now`` it processes what has arrived and stops; the checkpoint
    lets the next run resume where this one ended.
    """
    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: table.write_epoch(table.combine(df), epoch)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination(max_wait)
    return q
