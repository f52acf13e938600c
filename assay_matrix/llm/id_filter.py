"""A small bitmap that keeps most rows out of a join's shuffle.

Joining a table of long texts with a few ids would shuffle every text. The ids
set bits of a bitmap of fixed size, which every task gets; rows whose bit isn't
set surely have no partner. With very many ids most bits are set and the join
does more of the work, but the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BITS = 1 << 23


def _bit() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BITS))


def may_be_among(ids: DataFrame) -> Column:
    """Whether column ``doc_id`` may be among the ``doc_id`` of ``ids``; false is certain."""
    bits = ids.select(_bit().alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).collect()
    bitmap = np.zeros(BITS // 64, np.int64)
    for word, value in words:
        bitmap[word] = value
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(column: pa.Array) -> pa.Array:
        bit = np.asarray(column)
        return pa.array((shared.value[bit >> 6] >> (bit & 63) & 1).astype(bool))

    return arrow_udf(is_set, "boolean")(_bit())
