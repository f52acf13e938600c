"""Replicate records to one cell per compound and assay.

Records sharing a compound key and an assay are *replicates*; a *cell* is
their one resolved value. The compound key is ``cid`` for dump-wide and bulk
work and ``(list_id, identifier)`` for the consensus matrix, where records of
several compounds found under one identifier pool as replicates. Every
function here is one hash aggregate (or one partitioned window) on the pair
key, so its partial aggregation runs map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assay_matrix.functions.codes import inclusive_code, strict_code

# Delivery order of a record: its file, then its line in the file. Rows tied
# on both are exact copies, so any of them may stand for the others.
RECORD_ORDER = ("batch_id", "line_no")

# Records whose labels one task compares; their distinct labels stay in memory.
ROWS_PER_TASK = 500_000


def order_key(order: Sequence[str] = RECORD_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_codes(records: DataFrame, outcome: str = "outcome") -> DataFrame:
    """Add ``strict_code`` and ``inclusive_code`` to every record."""
    return records.withColumn("strict_code", strict_code(outcome)).withColumn(
        "inclusive_code", inclusive_code(outcome)
    )


def keyed(records: DataFrame) -> DataFrame:
    """Records that belong to a compound and an assay (a null ``cid`` names none).

    Stating ``aid IS NOT NULL`` here, rather than leaving joins on ``aid`` to
    infer it for one branch only, keeps the branches of a job that read the
    same cells identical, so Spark shuffles the records for them once.
    """
    return records.filter(F.col("cid").isNotNull() & F.col("aid").isNotNull())


def first_outcome(records: DataFrame, keys: Sequence[str] = ("cid",), order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Raw label of each pair's earliest record (null kept) and its record count."""
    return records.groupBy(*keys, "aid").agg(
        F.min_by("outcome", order_key(order)).alias("outcome"),
        F.count(F.lit(1)).alias("n_records"),
    )


def label_counts(records: DataFrame, keys: Sequence[str] = ("cid",), rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per pair: record count and distinct raw labels, null counting as a label.

    Few pairs have replicates, so combining records before the shuffle would
    save little and hold nearly all of them in memory. They are dealt out by
    pair first, to more tasks the more records there are.
    """
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // rows_per_task))
    dealt = records.select(*keys, "aid", "outcome").repartition(tasks, *keys, "aid")
    return dealt.groupBy(*keys, "aid").agg(
        F.count(F.lit(1)).alias("n_records"),
        # Wrapping in a struct makes a null label a distinct value of its own.
        F.count_distinct(F.struct(F.col("outcome"))).alias("n_labels"),
    )


def replicate_conflicts(records: DataFrame, keys: Sequence[str] = ("cid",)) -> DataFrame:
    """Pairs whose records carry two or more distinct raw labels."""
    return label_counts(records, keys).filter(F.col("n_labels") >= 2)


def consensus_value(code: str = "strict_code") -> Column:
    """Aggregate: the code all replicates share, else 0."""
    lo, hi = F.min(code), F.max(code)
    return F.when(lo == hi, lo).otherwise(F.lit(0)).cast("int")


def resolve_consensus(coded: DataFrame, keys: Sequence[str] = ("cid",), extra: Sequence[Column] = ()) -> DataFrame:
    """Consensus cells: agreeing replicates keep their strict code, others 0.

    Comparing codes rather than labels is intended: ``Inconclusive`` and
    ``Probe`` differ as labels but both code 0, so the cell is 0 either way.
    """
    return coded.groupBy(*keys, "aid").agg(consensus_value().alias("value"), *extra)


def resolve_consensus_as_written(
    coded: DataFrame, keys: Sequence[str] = ("cid",), order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Consensus cells by the label-based per-compound rule.

    The rule de-duplicates *labels*, not assays: among a
    compound's non-first records it takes the earliest record for each
    distinct raw label, and only those records' assays are checked for
    disagreement. Every other assay keeps the strict code of its first label.
    """
    pair = [*keys, "aid"]
    ordered = coded.withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy(*pair).orderBy(*[F.col(c) for c in order])),
    )
    checked = (
        ordered.filter(F.col("_rn") > 1)
        .groupBy(*keys, F.struct(F.col("outcome")).alias("_label"))
        .agg(F.min_by("aid", order_key(order)).alias("aid"))
        .select(*keys, "aid")
        .distinct()
        .withColumn("_checked", F.lit(True))
    )
    pairs = coded.groupBy(*pair).agg(
        F.min_by("strict_code", order_key(order)).alias("_first"),
        F.count_distinct(F.struct(F.col("outcome"))).alias("_n_labels"),
    )
    return (
        pairs.join(checked, pair, "left")
        .select(
            *pair,
            F.when(F.col("_checked") & (F.col("_n_labels") >= 2), F.lit(0))
            .otherwise(F.col("_first"))
            .cast("int")
            .alias("value"),
        )
    )


def code_counts(code: str = "inclusive_code") -> tuple[Column, Column, Column]:
    """How many replicates have the codes -1, 0 and 1: all that a reducer needs which ignores their order."""
    return tuple(F.count_if(F.col(code) == n) for n in (-1, 0, 1))


def reduced(how: str, counts: tuple[Column, Column, Column]) -> Column:
    """The named reducer's value for so many codes of -1, 0 and 1."""
    low, none, high = counts
    n = low + none + high
    total, squares = high - low, high + low

    def ranked(k):
        return F.when(k < low, -1).when(k < low + none, 0).otherwise(1)

    variance = F.when(n > 1, (squares - total * total / n) / (n - 1))
    values = {
        "max": lambda: F.when(high > 0, 1).when(none > 0, 0).otherwise(-1),
        "min": lambda: F.when(low > 0, -1).when(none > 0, 0).otherwise(1),
        "sum": lambda: total,
        "mean": lambda: total / n,
        "median": lambda: (ranked(F.floor((n - 1) / 2)) + ranked(F.floor(n / 2))) / 2,
        "count": lambda: n,
        "prod": lambda: F.when(none > 0, 0).when(low % 2 == 1, -1).otherwise(1),
        "nunique": lambda: sum((c > 0).cast("int") for c in counts),
        "std": lambda: F.sqrt(variance),
        "var": lambda: variance,
    }
    return values[how]().cast("double")


REDUCERS = ("max", "min", "sum", "mean", "median", "count", "first", "last", "prod", "nunique", "std", "var")


def _named_reducer(how: str, code: str, order: Sequence[str]) -> Column:
    if how not in REDUCERS:
        raise ValueError(f"unknown reducer {how!r}; named reducers are {sorted(REDUCERS)}")
    if how in ("first", "last"):
        return (F.min_by if how == "first" else F.max_by)(code, order_key(order)).cast("double")
    return reduced(how, code_counts(code))


def merge_replicates(
    coded: DataFrame,
    how: str | Callable[[Column], Column] = "max",
    keys: Sequence[str] = ("cid",),
    code: str = "inclusive_code",
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Bulk cells: one value per pair by a reducer, plus ``any_active``.

    ``how`` is a reducer name (see ``REDUCERS``), or a function from the code
    column to an aggregate column, which is the extension point for custom
    reducers (a grouped-aggregate pandas UDF also qualifies). ``any_active``
    is true when some replicate codes 1, whatever the reducer: it is what the
    min-actives filter counts.
    """
    value = _named_reducer(how, code, order) if isinstance(how, str) else how(F.col(code)).cast("double")
    return coded.groupBy(*keys, "aid").agg(
        value.alias("value"), F.bool_or(F.col(code) == 1).alias("any_active")
    )


def merge_replicates_udf(
    coded: DataFrame, reducer, keys: Sequence[str] = ("cid",), code: str = "inclusive_code"
) -> DataFrame:
    """Bulk cells with a grouped-aggregate pandas UDF as the reducer.

    Pairs with equally many codes of each kind get the same value, as long as
    the reducer ignores the order of its input, which Spark doesn't promise
    anyway. So it runs once for each distinct set of counts, of which there
    are few, and the pairs look their value up.
    """
    low, none, high = code_counts(code)
    kinds = ["_low", "_none", "_high"]
    cells = coded.groupBy(*keys, "aid").agg(low.alias("_low"), none.alias("_none"), high.alias("_high"))
    codes = F.concat(*(F.array_repeat(F.lit(n), F.col(kind).cast("int")) for n, kind in zip((-1, 0, 1), kinds, strict=True)))
    values = cells.select(*kinds).distinct().select(*kinds, F.explode(codes).alias(code)).groupBy(*kinds).agg(reducer(F.col(code)).cast("double").alias("value"))
    return cells.join(values, kinds).select(*keys, "aid", "value", (F.col("_high") > 0).alias("any_active"))


def _with_reduced(coded: DataFrame, named: dict[str, str], keys: Sequence[str], code: str, order: Sequence[str]) -> DataFrame:
    """Every record with its pair's value under the reducers ``named`` by their new columns; one window serves all."""
    pair = Window.partitionBy(*keys, "aid")
    kinds = ["_low", "_none", "_high"]
    ordered = {c: how for c, how in named.items() if how in ("first", "last")}
    counted = coded.select(
        "*",
        *(n.over(pair).alias(kind) for n, kind in zip(code_counts(code), kinds, strict=True)),
        *((F.min_by if how == "first" else F.max_by)(code, order_key(order)).over(pair).cast("double").alias(f"_{how}") for how in ordered.values()),
    )
    counts = tuple(map(F.col, kinds))
    return counted.select(*coded.columns, *(F.col(f"_{how}").alias(c) if c in ordered else reduced(how, counts).alias(c) for c, how in named.items()))


def annotate_replicates(coded: DataFrame, how: str = "mean", keys: Sequence[str] = ("cid",), code: str = "inclusive_code", order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Every record with its pair's merged value (by any named reducer) and its pair maximum."""
    return _with_reduced(coded, {"merged": how, "pair_max": "max"}, keys, code, order).withColumn("pair_max", F.col("pair_max").cast("int"))


def annotate_all_reducers(coded: DataFrame, keys: Sequence[str] = ("cid",), code: str = "inclusive_code", order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Every record with a column for each named reducer of its pair."""
    return _with_reduced(coded, {f"pair_{how}": how for how in REDUCERS}, keys, code, order)


def replicate_summary(coded: DataFrame, keys: Sequence[str] = ("cid",), code: str = "inclusive_code", order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Every named reducer at once, per pair, over one code column."""
    names = {"min": "min", "max": "max", "sum": "total", "mean": "mean", "median": "median", "first": "first", "last": "last"}
    spread = {"std": "std", "var": "variance"}
    return coded.groupBy(*keys, "aid").agg(
        F.count(F.lit(1)).alias("n_records"),
        *(_named_reducer(how, code, order).alias(name) for how, name in names.items()),
        _named_reducer("nunique", code, order).cast("long").alias("n_distinct"),
        *(_named_reducer(how, code, order).alias(name) for how, name in spread.items()),
    )
