"""Keep the call table current as export files arrive, without preparing old ones again.

A new file can hold lines with smaller ``seq`` than lines already seen, and a
new response can become the next response of requests paired earlier. The
state therefore keeps every client line, in blocks of ``seq``; per step of one or
more new files the job recomputes only:

* the blocks the files touch (all their requests re-pair inside the block),
* per (provider, block), the first response, so a request whose block has no
  later response finds the first one in a later block,
* the requests whose response lies outside their own block ("open"
  requests, including those still waiting), for the providers in the touched blocks;
  they are kept with all their columns, and leave once answered in their own block.

Every step is keyed and idempotent (upserts by ``seq``, rewritten blocks), and
a file is recorded as processed only after its changes are in, so a stop at
any point is repaired by processing the file again. Requests without a
response stay pending (open) and out of the call table until one arrives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.operators import prepare
from callscope.session import list_children, materialize, read_text_file, run_folder, write_text_file
from callscope.sources import upsert
from callscope.sources.tables import read_log_lines

BLOCK = "_block"


def _marker(state: str, name: str) -> str:
    return f"{state}/processed/{hashlib.sha1(name.encode('utf-8')).hexdigest()}"


def _answer(seq: str, time: str):
    return F.struct(F.col(seq).alias("rseq"), F.col(time).alias("rtime"))


def process_file(spark: SparkSession, lines: DataFrame, name: str, state: str, target: str, block_bits: int = 20) -> bool:
    """Apply one export file's lines; False when the file was already processed."""
    if read_text_file(spark, _marker(state, name)) is not None:
        return False
    process_files(spark, lines, [name], state, target, block_bits)
    return True


def process_files(spark: SparkSession, lines: DataFrame, names: list[str], state: str, target: str, block_bits: int = 20) -> None:
    """Apply the lines of export files that arrived together and record every file as processed."""
    prepare.check_log_columns(lines)
    columns = [c for c in lines.columns]
    client = (
        prepare.with_event_time(prepare.client_lines(lines))
        .withColumn("is_request", prepare.is_request("message"))
        .withColumn("is_response", prepare.is_response("message"))
    )
    store = f"{state}/lines"
    touched = upsert.merge_by_seq(spark, client, store, block_bits=block_bits)
    block_lines = upsert.read_table(spark, store, touched, schema=client.schema).withColumn(
        BLOCK, F.shiftright("seq", block_bits)
    )
    # All requests of the touched blocks are paired anew, so all their pods need later responses.
    providers = block_lines.filter(F.col("event_provider").isNotNull()).select("event_provider").distinct()

    # First response per (provider, block): rewrite the touched blocks.
    firsts = (
        block_lines.filter(F.col("event_provider").isNotNull())
        .groupBy("event_provider", BLOCK)
        .agg(F.min(F.when(F.col("is_response"), _answer("seq", "event_time"))).alias("first"))
    )
    summary = f"{state}/summary"
    (
        firsts.repartition(BLOCK).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(summary)
    )
    later = Window.partitionBy("event_provider").orderBy(F.col(BLOCK).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        spark.read.parquet(summary)
        .join(providers, "event_provider", "left_semi")
        .withColumn("later", F.last("first", ignorenulls=True).over(later))
        .select("event_provider", BLOCK, "later")
    )

    # Re-pair every request of the touched blocks inside its block.
    ahead = Window.partitionBy("event_provider", BLOCK).orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = (
        block_lines.withColumn("_a", F.when(F.col("is_response"), _answer("seq", "event_time")))
        .withColumn("local", F.last("_a", ignorenulls=True).over(ahead))
        .filter(F.col("is_request") & F.col("event_provider").isNotNull())
        .drop("_a")
    )
    # Open requests elsewhere (their block unchanged) of the providers in this file.
    open_path = f"{state}/open"
    reopened = (
        upsert.read_table(spark, open_path, schema=client.schema)
        .withColumn(BLOCK, F.shiftright("seq", block_bits))
        .filter(~F.col(BLOCK).isin(touched))
        .join(providers, "event_provider", "left_semi")
        .withColumn("local", F.lit(None).cast(local.schema["local"].dataType))
    )
    resolved = local.unionByName(reopened).join(carry, ["event_provider", BLOCK], "left").withColumn(
        "_found", F.coalesce("local", "later")
    )
    duration = (F.unix_millis(F.col("_found.rtime")) - F.unix_millis(F.col("event_time"))).cast("double")
    outcome, _ = materialize(resolved.withColumn("duration_ms", duration), "paired")

    calls = prepare.with_callee(
        outcome.filter(F.col("duration_ms").isNotNull()).withColumn("timestamp", F.col("event_time"))
    ).select(*[c for c in columns if c != "callee"], "callee", "duration_ms")
    dropped = outcome.filter(F.col("duration_ms").isNull()).select("seq")
    upsert.merge_by_seq(spark, calls, target, deletes=dropped)

    # Requests answered outside their own block (or not yet) stay open.
    still_open = outcome.filter(F.col("local").isNull()).select(*client.columns)
    closed = outcome.filter(F.col("local").isNotNull()).select("seq")
    upsert.merge_by_seq(spark, still_open, open_path, deletes=closed, block_bits=block_bits)

    for name in names:
        write_text_file(spark, _marker(state, name), name)


def export_files(lines: DataFrame) -> list[tuple[str, int]]:
    """Export files and their line counts, in ascending order of their smallest ``seq`` (a short list)."""
    order = lines.groupBy("source_file").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("lines"))
    return [(r["source_file"], r["lines"]) for r in order.orderBy("first", "source_file").collect()]


def backlog_steps(waiting: list[tuple[str, int]], done: int) -> list[list[str]]:
    """Waiting files in order, in steps of at most as many lines as came before the step, or of one file.

    ``done`` counts the lines processed so far. A file that arrives alone is a step of its own. A long
    backlog takes few steps, as each may double the table, so what every step costs hardly counts.
    """
    steps: list[list[str]] = []
    room = 0
    for name, lines in waiting:
        if not steps or lines > room:
            steps.append([])
            room = done
        steps[-1].append(name)
        room -= lines
        done += lines
    return steps


def run_incremental(spark: SparkSession, lines: DataFrame, state: str, block_bits: int = 20) -> DataFrame:
    """Process every export file of ``lines`` not yet recorded in ``state``."""
    target = f"{state}/calls"
    recorded = set(list_children(spark, f"{state}/processed"))
    files = [(name, count, _marker(state, name).rsplit("/", 1)[-1] in recorded) for name, count in export_files(lines)]
    done = sum(count for _, count, known in files if known)
    for names in backlog_steps([(name, count) for name, count, known in files if not known], done):
        process_files(spark, lines.filter(F.col("source_file").isin(names)), names, state, target, block_bits)
    return upsert.read_table(spark, target, schema=prepare.prepare_calls(lines.limit(0)).schema)


def prepare_calls_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the call table file by file from a folder's log lines."""
    return run_incremental(spark, read_log_lines(spark, folder), run_folder(spark, "incremental"))
