"""Jobs that write tables: preparation runs, exports, partitioned and upserted tables.

Outputs go under the session's shared folder (``spark.checkpoint.dir``), one
new folder per run, and each job returns its written table read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callscope.functions.time import utc_date
from callscope.operators import anomaly, call_trees, critical_path, graph, judged, prepare, quality, stats
from callscope.plans import answers
from callscope.plans.jobs import calls_of
from callscope.session import run_folder, setting
from callscope.sources.calls import call_defects, load_calls
from callscope.sources.export import EXPORT_COLUMNS, export_frame, read_calls_text, write_calls_text, write_export_frame
from callscope.sources.raw_csv import read_raw_log
from callscope.sources.tables import read_call_records, read_log_lines, read_table, read_view_requests
from callscope.sources import upsert


LOG = logging.getLogger(__name__)


@dataclass
class PreparationReport:
    """What a preparation run read and wrote."""

    source_rows: int
    calls_written: int
    target: str


def run_preparation(lines: DataFrame, target: str, text: bool = False, extras: Sequence[str] = ()) -> PreparationReport:
    """Prepare calls from raw lines and write them; counts come from observed metrics.

    Writes Parquet, or the processed CSV export when ``text`` is true, there with the columns ``extras`` too. Each
    count is observed in a stage that runs once per row: the line count at the
    scan, the call count on the written frame.
    """
    seen = Observation("lines_in")
    made = Observation("calls_out")
    counted = lines.observe(seen, F.count(F.lit(1)).alias("rows"))
    calls = prepare.prepare_calls(counted)
    if text:
        write_export_frame(export_frame(calls, extras=extras).observe(made, F.count(F.lit(1)).alias("rows")), target)
    else:
        calls.observe(made, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    report = PreparationReport(int(seen.get["rows"]), int(made.get["rows"]), target)
    LOG.info("prepared calls: %d lines read, %d calls written to %s", report.source_rows, report.calls_written, target)
    return report


def prepare_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the call table from raw lines, write it and read it back."""
    target = run_folder(spark, "calls")
    run_preparation(read_log_lines(spark, folder), target)
    return spark.read.parquet(target)


def prepare_raw_export(spark: SparkSession, path: str, target: str, text: bool = False) -> PreparationReport:
    """Prepare calls straight from raw CSV export files; a record's number is its line position.

    Writes Parquet, or the processed CSV export when ``text`` is true. Extra columns follow the known ones.
    """
    lines = read_raw_log(spark, path).drop("seq").withColumnRenamed("record_no", "seq")
    return run_preparation(lines, target, text, [c for c in lines.columns if c not in EXPORT_COLUMNS])


def export_calls_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared calls as the processed text export and read the text back."""
    target = run_folder(spark, "calls-export")
    write_calls_text(prepare.prepare_calls(read_log_lines(spark, folder)), target)
    return read_calls_text(spark, target)


def run_prepare_and_summarize(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare and export calls, load the export back and report the run with a summary."""
    target = run_folder(spark, "calls-export")
    report = run_preparation(read_log_lines(spark, folder), target, text=True)
    loaded = load_calls(read_calls_text(spark, target))
    summary = stats.dataset_summary(loaded)
    return summary.select(
        F.lit(report.source_rows).cast("bigint").alias("rows_in"),
        F.lit(report.calls_written).cast("bigint").alias("rows_out"),
        "num_records", "first_timestamp", "last_timestamp", "min_timestamp", "max_timestamp",
    )


def call_record_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export, write the typed table and, beside it, the rows that fail to parse."""
    base = run_folder(spark, "calls-loaded")
    records = read_call_records(spark, folder)
    load_calls(records).write.mode("overwrite").parquet(f"{base}/calls")
    call_defects(records).write.mode("overwrite").parquet(f"{base}/defects")
    return spark.read.parquet(f"{base}/defects")


def dedupe_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log with one row per line position and read it back."""
    target = run_folder(spark, "log-lines")
    prepare.dedupe_lines(read_log_lines(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the client lines that cannot pair (with reasons) and read them back."""
    target = run_folder(spark, "quarantine")
    client = prepare.dedupe_lines(prepare.client_lines(read_log_lines(spark, folder)))
    quality.quarantine_bad_lines(client).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def write_calls_by_day(calls: DataFrame, target: str) -> None:
    """Write calls partitioned by UTC request date, replacing only the days present.

    Each task writes one block of ``seq`` of one day, so no task grows with a day.
    """
    (
        calls.withColumn("day", utc_date("timestamp"))
        .repartition("day", F.shiftright("seq", upsert.BLOCK_BITS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


def write_calls_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare calls, write them by day and read the partitioned table back."""
    target = run_folder(spark, "calls-by-day")
    calls = prepare.prepare_calls(read_log_lines(spark, folder)).drop("ingested_at", "source_file")
    write_calls_by_day(calls, target)
    back = spark.read.parquet(target)
    return back.select("seq", "day", *[c for c in back.columns if c not in ("seq", "day")])


def daily_edge_history(calls: DataFrame) -> DataFrame:
    """Calls and mean latency per UTC day and caller-callee edge."""
    timed = calls.filter(
        F.col("timestamp").isNotNull() & F.col("service_name").isNotNull() & F.col("callee").isNotNull()
    ).withColumn("day", utc_date("timestamp"))
    return timed.groupBy("day", "service_name", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("duration_ms").alias("avg_ms")
    )


def upsert_edge_history(calls: DataFrame, days: list[str], target: str) -> None:
    """Recompute the given days and replace exactly those days' rows in ``target``.

    Dynamic partition overwrite swaps whole day partitions at commit, so a
    rerun replaces a day (edges absent from it disappear) and a stopped run
    leaves the previous rows in place. Every processed day also gets one
    marker row, so a day that now has no calls is replaced too;
    :func:`read_edge_history` leaves the markers out.
    """
    spark = calls.sparkSession
    rows = daily_edge_history(calls).filter(F.col("day").isin(*[F.lit(d).cast("date") for d in days]))
    markers = spark.createDataFrame([(d,) for d in days], "day string").select(
        F.col("day").cast("date").alias("day"),
        F.lit(None).cast("string").alias("service_name"),
        F.lit(None).cast("string").alias("callee"),
        F.lit(0).cast("bigint").alias("calls"),
        F.lit(None).cast("double").alias("avg_ms"),
        F.lit(True).alias("_marker"),
    )
    (
        rows.withColumn("_marker", F.lit(False))
        .unionByName(markers)
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


def read_edge_history(spark: SparkSession, target: str) -> DataFrame:
    """The daily edge history without the per-day marker rows."""
    back = spark.read.parquet(target).filter(~F.col("_marker"))
    return back.select("day", "service_name", "callee", "calls", "avg_ms")


def edge_history_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily edge history in several runs (out of order, one day twice)."""
    target = run_folder(spark, "edge-history")
    calls = calls_of(spark, folder).cache()
    days = [
        r[0].isoformat()
        for r in daily_edge_history(calls).select("day").distinct().orderBy("day").collect()
    ]
    half = len(days) // 2
    for batch in (days[half:], days[:half], days[:1]):
        if batch:
            upsert_edge_history(calls, batch, target)
    calls.unpersist()
    return read_edge_history(spark, target)


def merge_call_records(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Upsert the export into a seq-keyed call table in seq-range batches, one twice."""
    target = run_folder(spark, "call-table")
    calls = load_calls(read_call_records(spark, folder))
    bounds = calls.agg(F.min("seq"), F.max("seq")).first()
    if bounds[0] is None:
        return calls
    lo, hi = int(bounds[0]), int(bounds[1])
    step = (hi - lo) // batches + 1
    order = list(range(batches - 1, -1, -1)) + [batches // 2]
    for i in order:
        part = calls.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        upsert.merge_by_seq(spark, part, target)
    return upsert.read_table(spark, target)


def serve_startup(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard start-up: load calls, list traces and callers, summarise.

    The trace and caller lists are written as the start-up state; the
    returned row holds the record count, time bounds and the incoming range.
    """
    state = run_folder(spark, "startup")
    calls = load_calls(read_call_records(spark, folder)).cache()
    stats.list_traces(calls).write.parquet(f"{state}/traces")
    stats.list_services(calls).write.parquet(f"{state}/services")
    summary = stats.dataset_summary(calls).crossJoin(graph.incoming_range(graph.dependency_edges(calls)))
    summary.write.parquet(f"{state}/summary")
    calls.unpersist()
    return spark.read.parquet(f"{state}/summary")


def write_call_table(calls: DataFrame, target: str, file_rows: int = 4_000_000) -> None:
    """Write typed calls in order of their time, so that a query over a time range skips other files.

    Times are written as microseconds, since Parquet keeps no statistics of Spark's default type.
    """
    ordered = calls.repartitionByRange("timestamp", "seq").sortWithinPartitions("timestamp", "seq")
    with setting(calls.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        ordered.write.mode("overwrite").option("maxRecordsPerFile", file_rows).parquet(target)


def infer_call_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduce which call every call ran inside, and write it as ``call_links.parquet`` in a folder of its own."""
    target = run_folder(spark, "deduced-links")
    call_trees.infer_call_parents(calls_of(spark, folder)).write.parquet(f"{target}/call_links.parquet")
    return read_table(spark, target, "call_links")


def answer_view_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load the call table once and say for every dashboard request what it selects.

    The text export is typed and written first. A call table that an earlier job wrote in
    its place is read as it is.
    """
    table = read_call_records(spark, folder)
    if "duration_ms" not in table.columns:
        target = run_folder(spark, "call-table")
        write_call_table(load_calls(table), target)
        table = spark.read.parquet(target)
    return answers.answer_requests(table, read_view_requests(spark, folder))


def latency_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-edge, per-hour-of-day latency baseline and the calls that deviate from it."""
    return anomaly.flag_latency_anomalies(calls_of(spark, folder))


def judged_call_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Learn normal latencies and people's verdicts, store the model, report how well it does and flag all calls."""
    base = run_folder(spark, "latency-model")
    calls = read_table(spark, folder, "watched_calls")
    judged.learn_latency(calls).save(f"{base}/model")
    scored = judged.score_latency(calls, judged.load_model(spark, f"{base}/model"), learnt_from=True)
    judged.judged_report(scored).write.parquet(f"{base}/report")
    LOG.info("held-out verdicts: %s", spark.read.parquet(f"{base}/report").first())
    return scored.select("call_id", "expected_ms", "score", "anomalous")


def trace_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """For every trace, the chain of calls that bounds its end-to-end latency."""
    return critical_path.critical_paths(calls_of(spark, folder))


__all__ = [
    "PreparationReport",
    "answer_view_requests",
    "call_record_defects",
    "daily_edge_history",
    "dedupe_log_lines",
    "edge_history_daily_upsert",
    "export_calls_text",
    "judged_call_anomalies",
    "latency_anomaly_model",
    "merge_call_records",
    "prepare_calls",
    "prepare_raw_export",
    "quarantine_bad_lines",
    "run_preparation",
    "run_prepare_and_summarize",
    "serve_startup",
    "trace_critical_path",
    "read_edge_history",
    "upsert_edge_history",
    "write_call_table",
    "write_calls_by_day",
    "write_calls_by_day_job",
]
