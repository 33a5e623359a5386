"""Running totals and ordered ranges over tables too large for one window partition."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000


def range_starts(df: DataFrame, key: str, rows: int = ROWS_PER_RANGE) -> list[int]:
    """First keys of consecutive ranges of about ``rows`` rows each (a long column, nulls left out).

    Every start is a key of the table, so the least key of each range is known. The
    list holds eight bytes for each range, not for each row.
    """
    n = df.where(F.col(key).isNotNull()).count()
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // rows))
    parts = max(1, min(parts, n))
    points = [i / parts for i in range(1, parts)]
    low, mid = df.agg(F.min(key), F.percentile_approx(key, points, max(10_000, 20 * parts)) if points else F.array()).first()
    return sorted({low, *mid}) if low is not None else []


def range_of(key: Column, starts: list[int]) -> Column:
    """Number of the range that holds a key; null keys are in range 0."""
    edges = np.array(starts[1:], dtype="int64")

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right").astype("int32"))

    return find(F.coalesce(key, F.lit(starts[0] if starts else 0)).cast("long"))


def running_total(df: DataFrame, groups: list[str], key: str, value: Column, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same groups before this row.

    Rows are in order of ``key``, a long, and then of the columns ``ties``. Each group is
    cut into key ranges that are summed apart; the ranges' totals are summed again and
    added, so a group of any size spreads over many tasks. ``df`` is read twice and
    should be a stored table; group columns hold no nulls.
    """
    starts = range_starts(df, key)
    cut = df.withColumn("_range", range_of(F.col(key), starts)).withColumn("_value", value.cast("long"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = cut.groupBy(*groups, "_range").agg(F.sum("_value").alias("_sum"))
    bases = bases.select(*groups, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*groups, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = local.join(bases, [*groups, "_range"])
    return joined.select(*(F.col(c) for c in df.columns), (F.col("_base") + F.col("_local")).alias(name))
