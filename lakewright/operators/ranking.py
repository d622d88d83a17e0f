"""Top-N ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from lakewright.sqltext import col, quote_columns


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, with their 1-based rank in ``place``.

    Ties are broken by ascending ``tiebreak_col``. Spark applies the limit to each input partition
    before the shuffle (for ``n`` up to 1,000 by default), so large groups do not cause skew.
    """
    window = Window.partitionBy(*quote_columns(group_cols)).orderBy(
        col(score_col).desc(), col(tiebreak_col)
    )
    return df.withColumn("place", row_number().over(window)).filter(F.col("place") <= n)
