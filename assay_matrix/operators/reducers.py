"""Custom replicate reducers (grouped-aggregate pandas UDFs).

A reducer receives the codes of one compound-assay pair as a pandas Series
and returns one number, whatever their order. It runs once for all pairs with
equally many codes of each kind.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf


@pandas_udf("double")
def most_frequent_code(codes: pd.Series) -> float:
    """The code most replicates carry; ties go to the higher code."""
    counts = codes.value_counts()
    top = counts.max()
    return float(counts[counts == top].index.max())
