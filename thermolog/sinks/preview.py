"""Console preview: schema and the first rows, untruncated."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Print ``df``'s schema and up to ``n`` rows in full; return up to ``n`` rows.

    Any rows will do, so no more of the input is read than it takes to find
    them. Those returned may differ from those printed.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    first = df.limit(n)
    df.printSchema()
    first.show(n, truncate=False)
    return first
