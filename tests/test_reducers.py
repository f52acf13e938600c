"""Reducers computed from three counts equal pandas on the codes themselves."""

import itertools
import math

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from assay_matrix.operators import replicates

UNORDERED = [how for how in replicates.REDUCERS if how not in ("first", "last")]


@pytest.fixture(scope="module")
def coded(spark):
    groups = [c for n in range(1, 6) for c in itertools.combinations_with_replacement((-1, 0, 1), n)]
    rows = [(cid, 1, code, 0, k) for cid, codes in enumerate(groups) for k, code in enumerate(codes)]
    return groups, spark.createDataFrame(rows, "cid long, aid long, inclusive_code int, batch_id long, line_no long")


@pytest.mark.parametrize("how", UNORDERED)
def test_reducers_equal_pandas(coded, how):
    groups, df = coded
    annotated = {r.cid: r.merged for r in replicates.annotate_replicates(df, how).select("cid", "merged").distinct().collect()}
    for r in replicates.merge_replicates(df, how).collect():
        want = float(getattr(pd.Series(groups[r.cid]), how)())
        got = math.nan if r.value is None else r.value
        assert got == pytest.approx(want, nan_ok=True) and r.value == annotated[r.cid]
        assert r.any_active == (1 in groups[r.cid])


def test_unknown_reducers_are_refused(coded):
    with pytest.raises(ValueError):
        replicates.merge_replicates(coded[1], "mode")


def test_a_custom_reducer_runs_once_for_equal_counts(spark, coded):
    calls = spark.sparkContext.accumulator(0)

    @pandas_udf("double")
    def span(codes: pd.Series) -> float:
        calls.add(1)
        return float(codes.max() - codes.min())

    groups, df = coded
    many = df.drop("aid").crossJoin(spark.range(20).withColumnRenamed("id", "aid"))
    got = replicates.merge_replicates_udf(many, span).collect()
    assert len(got) == 20 * len(groups)
    assert all(r.value == max(groups[r.cid]) - min(groups[r.cid]) and r.any_active == (1 in groups[r.cid]) for r in got)
    assert 0 < calls.value <= 2 * len(groups)


def test_no_reducer_gathers_or_sorts_codes(coded):
    for df in (replicates.replicate_summary(coded[1]), replicates.merge_replicates(coded[1], "median"), replicates.annotate_all_reducers(coded[1])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(word in plan for word in ("collect_set(", "median(", "percentile(", "Expand"))
