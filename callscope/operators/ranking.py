"""Positions and top-k without funnelling a whole table through one task.

A window with no partition runs in a single task. These helpers rank inside
buckets of the order key and add the row counts of earlier buckets, taken
from a small table with one row per bucket, or keep a top-k per salted
sub-group before the final pick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order_col: str, name: str = "position", bucket_bits: int = 20) -> DataFrame:
    """1-based position by an integer column whose values are unique.

    Rows are ranked inside buckets of ``order_col >> bucket_bits``; each bucket
    adds the count of all rows in earlier buckets (prefix sums over the bucket
    table, whose size is the key range divided by ``2 ** bucket_bits``).
    """
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).select(
        "_bucket", "_offset"
    )
    inside = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        keyed.withColumn("_local", F.row_number().over(inside))
        .join(offsets, "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_offset", "_local")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    name: str = "rank",
    salt_col: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order``, numbered 1..k.

    Rows are first cut to ``k`` per (group, salt) so that a hot group spreads
    over ``salts`` tasks; the final pick sees at most ``k * salts`` rows per
    group. ``order`` must be a total order for stable results.
    """
    if salt_col is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
        first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = (
            salted.withColumn("_r", F.row_number().over(first))
            .filter(F.col("_r") <= k)
            .drop("_r", "_salt")
        )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(final)).filter(F.col(name) <= k)


def max_before(df: DataFrame, order_col: str, value_col: str, name: str, bucket_bits: int = 16) -> DataFrame:
    """Add ``name``: the largest ``value_col`` over rows with a smaller ``order_col``.

    Order values must be unique. Rows are split into buckets of the order
    key; a running max inside each bucket is combined with the max of all
    earlier buckets, taken from a small table with one row per bucket.
    """
    keyed = df.withColumn("_bucket", F.shiftright(F.col(order_col), bucket_bits))
    tops = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_top"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.withColumn("_carry", F.max("_top").over(earlier)).select("_bucket", "_carry")
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_in", F.max(value_col).over(inside))
        .join(carried, "_bucket")
        .withColumn(name, F.greatest(F.col("_in"), F.col("_carry")))
        .drop("_bucket", "_in", "_carry")
    )
