"""Join rows with a value of their group when one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1000


def join_groups(rows: DataFrame, groups: DataFrame, *key: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per ``key`` and its number of rows, ``n``.

    A join by key would bring all rows of a group to one task. So the values
    of the ``LARGEST`` groups go to every task instead, and their rows stay
    where they are. Any other group has under a thousandth of the rows. Rows
    without a group, or with a null in the key, are left out.
    """
    largest = groups.orderBy(F.desc("n"), *key).limit(LARGEST)
    in_place = rows.join(F.broadcast(largest), [*key])
    others = rows.join(F.broadcast(largest.select(*key)), [*key], "left_anti").join(groups, [*key])
    return in_place.unionByName(others)
