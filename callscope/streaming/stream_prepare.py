"""Pair requests with responses continuously as log lines stream in.

Lines arrive in ascending ``seq``. Each micro-batch pairs its new client
lines together with the requests still pending from earlier batches; since
every pending request precedes every new line, the new responses are exactly
the ones those requests can still reach. Requests that found their response
leave the pending set (as a call when both times exist); the rest stay
pending. Pending requests are written per batch id and calls are upserted by
``seq``, so a batch re-run after a failure reproduces the same state. A line whose
``seq`` isn't beyond all earlier batches is a copy and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators import prepare
from callscope.session import materialize, read_text_file, write_text_file
from callscope.sources import upsert
from callscope.streaming.common import file_stream, latest_before, run_to_end


def _pending_before(spark: SparkSession, state: str, batch_id: int, schema) -> DataFrame:
    earlier = latest_before(spark, f"{state}/pending", batch_id)
    return spark.read.parquet(earlier) if earlier else spark.createDataFrame([], schema)


def pair_batch(new_lines: DataFrame, pending: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Calls completed by this batch and the requests still waiting afterwards."""
    client = prepare.with_event_time(prepare.client_lines(new_lines)).select(*columns, "event_time")
    paired = prepare.pair_calls(client.unionByName(pending))
    requests, _ = materialize(paired.filter(F.col("is_request") & F.col("event_provider").isNotNull()), "paired")
    calls = prepare.with_callee(
        requests.filter(F.col("duration_ms").isNotNull()).withColumn("timestamp", F.col("event_time"))
    ).select(*columns, "callee", "duration_ms")
    still = requests.filter(F.col("response_seq").isNull()).select(*columns, "event_time")
    return calls, still


def prepare_stream(lines: DataFrame, state: str, target: str) -> StreamingQuery:
    """Start the pairing query over a stream of raw log lines."""
    prepare.check_log_columns(lines)
    columns = list(lines.columns)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = batch.select(*columns).schema.add("event_time", "timestamp")
        pending = _pending_before(spark, state, batch_id, schema)
        earlier = latest_before(spark, f"{state}/newest", batch_id)
        seen = int(read_text_file(spark, earlier)) if earlier else None
        new = batch if seen is None else batch.filter(F.col("seq") > seen)
        newest = new.agg(F.max("seq")).first()[0]
        if newest is None:  # copies only
            return
        calls, still = pair_batch(new.select(*columns), pending, columns)
        still.write.mode("overwrite").parquet(f"{state}/pending/batch={batch_id}")
        upsert.merge_by_seq(spark, calls, target)
        write_text_file(spark, f"{state}/newest/batch={batch_id}", str(newest))

    return (
        lines.writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def run_prepare_stream(spark: SparkSession, source: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file now in ``source``; return the call table so far."""
    schema = spark.read.parquet(source).schema
    lines = file_stream(spark, source, schema, files_per_batch)
    target = f"{state}/calls"
    run_to_end(prepare_stream(lines, state, target))
    empty = prepare.prepare_calls(spark.createDataFrame([], schema)).schema
    return upsert.read_table(spark, target, schema=empty)
