"""Assay filters and the matrix shapes: dense long rows, wide, transposed.

The working form is long (one row per compound key and assay). The dense
form adds the zero cells a matrix shows. Each entry meets its own few cells
and its list's kept assays (at most the size of the assay catalogue) as arrays,
and the dense rows are made from these last, so they are never shuffled and no
list is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_aid_list(aids: Iterable) -> list[int]:
    """User assay list to integers: text entries are trimmed and read as integers."""
    out = []
    for a in aids:
        if a is None:
            continue
        s = str(a).strip()
        if s == "":
            continue
        out.append(int(s))
    return out


def restrict_assays(records: DataFrame, aids=None) -> DataFrame:
    """Keep records of the listed assays, all columns unchanged.

    ``aids`` is ``None`` or empty, as a list or table (keep everything), a Python list of
    ids or id texts (an ``IN`` filter that reaches the Parquet scan), or a
    DataFrame with one column of ids or id texts (a left-semi join; the list
    side is tiny next to the records and is broadcast when its size allows).
    """
    if aids is None:
        return records
    if isinstance(aids, DataFrame):
        col = aids.columns[0]
        wanted = (
            aids.select(F.trim(F.col(col).cast("string")).try_cast("long").alias("aid"))
            .filter(F.col("aid").isNotNull())
            .distinct()
        )
        if wanted.isEmpty():
            return records
        return records.join(wanted, "aid", "left_semi")
    ids = parse_aid_list(aids)
    if not ids:
        return records
    return records.filter(F.col("aid").isin(ids))


def filter_min_actives(cells: DataFrame, kept: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Cells of kept assays only (``kept`` from ``counts.kept_assays``)."""
    return cells.join(kept.select(*group, "aid"), [*group, "aid"], "left_semi")


def with_assays(entries: DataFrame, kept: DataFrame, group: Sequence[str] = ("list_id",)) -> DataFrame:
    """Each entry once per kept assay of its group (an ``aid`` column is added).

    The group's assays are gathered into one sorted array per group (bounded
    by the assay catalogue, so small enough to broadcast) and exploded onto
    the entries; a group without kept assays gives no rows. With no group,
    the whole table is one group.
    """
    if not group:
        entries = entries.withColumn("_g", F.lit(0))
        kept = kept.withColumn("_g", F.lit(0))
        group = ("_g",)
    per_group = kept.groupBy(*group).agg(F.array_sort(F.collect_set("aid")).alias("_aids"))
    cols = [c for c in entries.columns if c != "_g"]
    return entries.join(per_group, list(group), "inner").select(*cols, F.explode("_aids").alias("aid"))


def aligned_rows(
    entries: DataFrame,
    kept: DataFrame,
    cells: DataFrame,
    cell_key: Sequence[str],
    group: Sequence[str] = ("list_id",),
    missing=None,
    value: str = "value",
) -> DataFrame:
    """One row per entry and kept assay, with the entry's cell ``value`` or ``missing``.

    ``entries`` holds the output row key (e.g. list_id, pos, identifier) and
    the ``cell_key`` columns that find its cell; ``kept`` holds ``group`` +
    ``aid``; ``cells`` holds ``cell_key`` + ``aid`` + ``value``, one row per
    key and assay.
    """
    cell = F.struct("aid", F.col(value).alias("value"))
    held = cells.filter(F.col("aid").isNotNull()).groupBy(*cell_key).agg(F.map_from_entries(F.collect_list(cell)).alias("_held"))
    # Entries are few and small next to the rows made from them, so they are
    # dealt out by number, not by size.
    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = entries.join(held, list(cell_key), "left").repartition(parts, *entries.columns)
    columns = kept.select(*group, "aid").distinct().groupBy(*group).agg(F.array_sort(F.collect_list("aid")).alias("_aids"))
    rows = found.join(columns, list(group)) if group else found.crossJoin(F.broadcast(columns))
    own = F.coalesce(F.element_at("_held", F.col("aid")), F.lit(missing)) if missing is not None else F.element_at("_held", F.col("aid"))
    return rows.select(*entries.columns, "_held", F.explode("_aids").alias("aid")).select(*entries.columns, "aid", own.alias(value))


def dense_rows(
    entries: DataFrame,
    kept: DataFrame,
    cells: DataFrame,
    cell_key: Sequence[str],
    group: Sequence[str] = ("list_id",),
) -> DataFrame:
    """One row per entry and kept assay, with the entry's cell value or 0; input as for ``aligned_rows``."""
    values = cells.withColumn("value", F.coalesce(F.col("value").cast("double"), F.lit(0.0)))
    return aligned_rows(entries, kept, values, cell_key, group, missing=0.0)


def pivot_matrix(cells: DataFrame, row_key: Sequence[str], aids: list) -> DataFrame:
    """Long cells to wide: a row per row key, a column per assay id, gaps 0.

    ``aids`` fixes the columns (ascending ids), so Spark need not discover
    them with an extra pass.
    """
    aids = sorted(aids)
    wide = cells.groupBy(*row_key).pivot("aid", aids).agg(F.first("value"))
    names = [str(a) for a in aids]
    return wide.na.fill(0.0, subset=names) if names else wide


def align_vectors(cells: DataFrame, items: list, item_col: str = "identifier") -> DataFrame:
    """Assay-major alignment: a row per assay, a column per item, null if untested."""
    return cells.groupBy("aid").pivot(item_col, items).agg(F.first("value"))


def transpose_matrix(wide: DataFrame, id_col: str = "aid", key_name: str = "identifier") -> DataFrame:
    """Assay-by-item table to long cells ``(key, aid, value)`` with nulls as 0.

    Pivot the result with ``pivot_matrix`` for the item-by-assay matrix.
    """
    value_cols = [c for c in wide.columns if c != id_col]
    long = wide.unpivot([id_col], value_cols, key_name, "value")
    return long.select(
        F.col(key_name), F.col(id_col).alias("aid"), F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value")
    )
