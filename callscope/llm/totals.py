"""Running totals over a global order without one task for the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import materialize


def totals_before(df: DataFrame, order: list[Column], sums: dict[str, str], name: str) -> DataFrame:
    """Add, for each ``new: column`` of ``sums``, the column's sum over all earlier rows.

    ``order`` must be a total order. Rows are dealt into ranges of the order, and
    the range of each row is written down (``name`` labels the folder), so that a
    window runs inside each range and adds the totals of the earlier ranges. Only
    the range totals, one row per range, meet in one task.
    """
    rows, _ = materialize(df, f"{name}-rows")
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    dealt, _ = materialize(dealt, f"{name}-ranges")
    ranges = dealt.groupBy("_range").agg(*(F.sum(c).alias(f"_{new}") for new, c in sums.items()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", *(F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumns({new: F.coalesce(F.sum(c).over(inside), F.lit(0)) for new, c in sums.items()})
        .join(ranges, "_range")
        .withColumns({new: F.col(new) + F.col(f"_{new}") for new in sums})
        .drop("_range", *(f"_{new}" for new in sums))
    )
