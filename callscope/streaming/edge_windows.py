"""Calls per caller-callee edge in one-minute windows, continuously, without late calls.

A call is late when its time is more than ``late_after`` before the largest
time of any call earlier in the stream (smaller ``seq``). The rule is per
row, not per micro-batch, so it is applied inside each batch: the running
maximum over earlier rows of the batch (bucketed prefix maxima) is combined
with the maximum of all earlier batches, kept as a running maximum in one
small file per batch (the next batch reads only the latest). Beside it stands the
largest ``seq`` so far: a call that isn't beyond it is a copy.
Every batch writes its window counts to its own folder; a re-run batch
rewrites the same folder, so restarts never count twice. The result is the
sum over batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.time import floor_timestamp
from callscope.operators.ranking import max_before
from callscope.session import list_children
from callscope.sources.calls import dedupe_by_seq, type_calls
from callscope.streaming.common import file_stream, latest_before, run_to_end

EDGE = ["service_name", "callee"]


def _earlier_max(spark: SparkSession, state: str, batch_id: int) -> tuple:
    """Largest time and ``seq`` of all batches before ``batch_id``: the latest batch's running maxima."""
    earlier = latest_before(spark, f"{state}/maxes", batch_id)
    return tuple(spark.read.parquet(earlier).select("max_time", "max_seq").first()) if earlier else (None, None)


def count_batch(batch: DataFrame, prior_max, late_after_s: int) -> tuple[DataFrame, DataFrame]:
    """Window counts of one batch's on-time calls, and the batch's largest time and ``seq``."""
    calls = batch.select("seq", "timestamp", *EDGE)
    ranked = max_before(calls, "seq", "timestamp", "_before")
    bound = F.greatest(F.col("_before"), F.lit(prior_max).cast("timestamp")) if prior_max is not None else F.col("_before")
    late = F.unix_millis(F.col("timestamp")) < F.unix_millis(bound) - late_after_s * 1000
    counted = ranked.filter(
        F.col("timestamp").isNotNull()
        & F.col("service_name").isNotNull()
        & F.col("callee").isNotNull()
        & ~F.coalesce(late, F.lit(False))
    )
    counts = (
        counted.withColumn("window_start", floor_timestamp("timestamp", 60))
        .groupBy("window_start", *EDGE)
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    top = calls.agg(F.max("timestamp").alias("max_time"), F.max("seq").alias("max_seq"))
    return counts, top


def edge_window_stream(records: DataFrame, state: str, late_after_s: int = 600) -> StreamingQuery:
    """Start the windowed edge count over a stream of call-export rows."""
    calls = type_calls(records)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior, seen = _earlier_max(spark, state, batch_id)
        new = dedupe_by_seq(batch if seen is None else batch.filter(F.col("seq") > seen))
        counts, top = count_batch(new, prior, late_after_s)
        counts.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        running = top.select(
            F.greatest(F.col("max_time"), F.lit(prior).cast("timestamp")).alias("max_time"),
            F.greatest(F.col("max_seq"), F.lit(seen).cast("bigint")).alias("max_seq"),
        )
        running.coalesce(1).write.mode("overwrite").parquet(f"{state}/maxes/batch={batch_id}")

    return (
        calls.writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def windowed_counts(spark: SparkSession, state: str) -> DataFrame:
    """The current result: counts summed over all processed batches."""
    if not list_children(spark, f"{state}/counts"):
        return spark.createDataFrame([], "window_start timestamp, service_name string, callee string, calls bigint")
    return (
        spark.read.parquet(f"{state}/counts")
        .groupBy("window_start", *EDGE)
        .agg(F.sum("calls").cast("bigint").alias("calls"))
    )


def run_edge_windows(spark: SparkSession, source: str, state: str, files_per_batch: int = 1, late_after_s: int = 600) -> DataFrame:
    """Process every file now in ``source`` and return the windowed counts."""
    schema = spark.read.parquet(source).schema
    records = file_stream(spark, source, schema, files_per_batch)
    run_to_end(edge_window_stream(records, state, late_after_s))
    return windowed_counts(spark, state)
