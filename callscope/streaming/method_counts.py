"""Calls per method, kept current as processed calls stream in.

A streaming aggregation whose running counts live in the checkpointed state
store; each micro-batch rewrites the (small) complete histogram. A restart
resumes from the checkpoint, so no call is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.sources.calls import type_calls
from callscope.streaming.common import drop_copies, file_stream, run_to_end


def method_count_stream(records: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Start the histogram query over a stream of call-export rows (text columns)."""
    calls = type_calls(drop_copies(records))
    counts = (
        calls.filter(F.col("event_code").isNotNull())
        .groupBy("event_code")
        .agg(F.count(F.lit(1)).alias("calls"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_method_counts(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file now in ``source`` and return the current histogram."""
    schema = spark.read.parquet(source).schema
    records = file_stream(spark, source, schema, files_per_batch)
    run_to_end(method_count_stream(records, f"{state}/checkpoint", f"{state}/counts"))
    return spark.read.parquet(f"{state}/counts")
