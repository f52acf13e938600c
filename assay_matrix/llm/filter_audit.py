"""How a chain of quality filters works together, for every order of the filters.

A document leaves at the first filter that it fails, so what a filter removes
depends on those before it. Trying each order on the corpus isn't needed: only
which filters a document fails matters, and few combinations exist. A mask
matrix holds 0 where a combination fails a filter; another matrix holds each
filter's position in each order. Added and minimised over the filters, as in a
matrix product, they give the step at which the combination leaves. Counts of
documents are then scattered to these steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_matrix.llm.documents import documents, stored
from assay_matrix.llm.group_join import join_groups
from assay_matrix.sources.tables import read_table

# 5,040 orders; each further filter multiplies them.
MOST_FILTERS = 7

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Min-plus product: the step, from 0, at which each row of ``fails`` leaves in each order.

    ``fails`` is rows by filters, ``positions`` orders by filters. Rows that
    fail nothing get the number of filters.
    """
    never = positions.shape[1]
    mask = np.where(fails, 0, never)
    return np.minimum((mask[:, None, :] + positions[None, :, :]).min(2), never)


def filter_interactions(checked: DataFrame, filters: list[str], part: str, marks: tuple[str, ...] = ()) -> DataFrame:
    """What each filter does at its step, for each value of ``part`` and each order of ``filters``.

    ``checked`` has a boolean column per filter (true: fails; null counts as
    false) and per mark. Each result row counts documents of the part:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing the
    filter but gone before), ``unique_fails`` (failing this filter alone),
    ``lost_<mark>`` (removed and marked), and ``shapley``, the filter's
    ``removed`` summed over all orders. An empty table has no parts.
    """
    k = len(filters)
    if not 1 <= k <= MOST_FILTERS:
        raise ValueError(f"give 1 to {MOST_FILTERS} filters")
    orders = np.array(list(permutations(range(k))))
    names = [",".join(filters[f] for f in order) for order in orders.tolist()]
    rows, positions = np.arange(len(orders))[:, None], np.argsort(orders, axis=1)

    def scatter(steps: np.ndarray, counts: pd.Series) -> np.ndarray:
        """Counts by order and step at which they leave; the last column holds what stays."""
        sums = np.zeros((len(orders), k + 1), np.int64)
        np.add.at(sums, (rows.T, steps), counts.to_numpy()[:, None])
        return sums

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        fails = group[filters].to_numpy()
        n = group["n"].to_numpy()
        steps = removal_steps(fails, positions)
        removed = scatter(steps, group["n"])[:, :k]
        alone = (n[:, None] * (fails & (fails.sum(1) == 1)[:, None])).sum(0)
        by_filter = np.zeros(k, np.int64)
        np.add.at(by_filter, orders, removed)
        return pd.DataFrame({
            "part": group["part"].iloc[0],
            "filter_order": np.repeat(names, k),
            "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)),
            "filter": np.array(filters)[orders].ravel(),
            "kept": (n.sum() - removed.cumsum(1)).ravel(),
            "removed": removed.ravel(),
            "redundant": ((n @ fails)[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            **{f"lost_{m}": scatter(steps, group["n"].where(group[m], 0))[:, :k].ravel() for m in marks},
            "shapley": by_filter[orders].ravel(),
        })

    # At most one row per part, combination of filters and combination of marks.
    counts = checked.groupBy(F.col(part).alias("part"), *(F.coalesce(c, F.lit(False)).alias(c) for c in (*filters, *marks))).agg(F.count(F.lit(1)).alias("n"))
    numbers = ("kept", "removed", "redundant", "unique_fails", *(f"lost_{m}" for m in marks), "shapley")
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, filter string, {', '.join(f'{c} long' for c in numbers)}")


def text_rules() -> dict[str, Column]:
    """Rules that judge a text by itself; true where it fails."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,  # short
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),  # repetitive
        "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"),  # shouting
        "D": text.rlike("[#$%&*|]"),  # markup or code
    }


def check_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the rules ``A`` to ``E`` for each row; true where the text fails.

    ``E`` fails a text that a smaller ``doc_id`` has, too, wherever in the
    table. An absent text is an empty one, an absent source an empty name. A
    row without an id is never a later copy, nor is one that repeats its own id.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), digest.alias("digest"), *(c.alias(name) for name, c in text_rules().items())))
    firsts = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    return join_groups(rows, firsts, "digest").select("doc_id", "source", *text_rules(), F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("E"))


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters in all 120 orders on the stored documents, by source, with good and toxic documents lost."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    checked = check_documents(documents(spark, folder)).join(labels, "doc_id", "left")
    report = filter_interactions(checked, list("ABCDE"), "source", ("good", "toxic"))
    return report.select(
        "part", F.replace("filter_order", F.lit(","), F.lit("")).alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley",
    )
