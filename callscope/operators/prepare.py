"""Log preparation: client lines, line times, callees and request/response pairing.

Pairing is a forward as-of self-join by line position: each request takes the
first response after it in file order (``seq``) from the same, non-null
``event_provider``. Responses are not consumed, so several requests may share
one. Times play no part in choosing the response; a response with a bad time
still answers the request, which then has no duration.

Spark has no as-of join, so it is a window: partitioned by provider and a
``seq`` chunk, ordered by ``seq`` descending, the last response seen in the
running frame is the next response after the row. Chunking splits a hot
provider (one pod may emit a tenth of the log) over many tasks; requests left
without a response in their chunk take the first response of the provider's
next chunk that has one, from a small per-chunk summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import callee_of, is_client_line, is_request, is_response
from callscope.functions.time import add_event_time
from callscope.session import shuffle_tasks

REQUIRED_LOG_COLUMNS = ("seq", "message", "timestamp", "event_provider")

# Lines per pairing chunk: bounds the rows of one window partition whatever
# the provider skew.
DEFAULT_CHUNK = 1 << 20
# Lines whose ``seq`` is equal but for so many low bits are shuffled together.
NEIGHBOUR_BITS = 12


def check_log_columns(lines: DataFrame) -> None:
    """Fail early when a column that preparation needs is missing."""
    missing = [c for c in REQUIRED_LOG_COLUMNS if c not in lines.columns]
    if missing:
        raise ValueError(f"log lines lack required columns: {missing}")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line position; rows sharing a ``seq`` are full copies.

    Text columns rule out a hash aggregate, and ``dropDuplicates`` would sort all rows before
    and after the shuffle. Here they are sorted once, after it. Neighbouring lines stay
    together, since their texts are alike and so take less room in the shuffle.
    """
    block = F.shiftright(F.col("seq").try_cast("bigint"), NEIGHBOUR_BITS)
    upto = Window.partitionBy("_near", "seq").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = lines.withColumn("_near", block).repartition("_near")
    return near.withColumn("_copy", F.count(F.lit(1)).over(upto)).filter(F.col("_copy") == 1).drop("_near", "_copy")


def client_lines(lines: DataFrame) -> DataFrame:
    """Lines that record a client call or its response (all columns kept)."""
    return lines.filter(is_client_line("message"))


def with_event_time(lines: DataFrame, source: str = "timestamp", target: str = "event_time") -> DataFrame:
    """Add the parsed line time (UTC, cut to milliseconds; null if unparseable)."""
    return add_event_time(lines, source, target)


def with_callee(lines: DataFrame) -> DataFrame:
    """Add ``callee``: the second ``:`` field of the message when there are three."""
    return lines.withColumn("callee", callee_of("message"))


def pair_calls(client: DataFrame, chunk: int = DEFAULT_CHUNK, dedupe: bool = True) -> DataFrame:
    """Pair each request with its provider's next response in ``seq`` order.

    ``client`` holds client lines with ``seq``, ``event_provider``, ``message``
    and ``event_time``; other columns pass through. When ``dedupe`` is true,
    copies of a line are dropped by the same sort that pairing needs.
    Adds ``is_request``, ``is_response``, ``response_seq``, ``response_time``
    and ``duration_ms`` (response time minus request time, in ms).
    """
    lines = (
        client.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)).cast("bigint"))
        .withColumn("is_request", is_request("message"))
        .withColumn("is_response", is_response("message"))
    )
    keys = ["event_provider", "_chunk"]
    # First response of every (provider, chunk) present (null when the chunk has none), then the
    # first one in any later chunk of the provider. Minimums combine before the shuffle and copies
    # don't change them, so this reads the lines as they come and shuffles one row per chunk and task.
    firsts = lines.withColumn("_rseq", F.when(F.col("is_response"), F.col("seq"))).groupBy(*keys).agg(
        F.min("_rseq").alias("rseq"), F.min_by("event_time", "_rseq").alias("rtime")
    )
    later = Window.partitionBy("event_provider").orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = F.when(F.col("rseq").isNotNull(), F.struct("rseq", "rtime"))
    carry = firsts.withColumn("_first", first).select(
        *keys, F.last("_first", ignorenulls=True).over(later).alias("_later")
    )

    lines = lines.repartition(shuffle_tasks(lines), *keys)
    answer = F.when(
        F.col("is_response"),
        F.struct(F.col("seq").alias("rseq"), F.col("event_time").alias("rtime")),
    )
    order = Window.partitionBy(*keys).orderBy(F.col("seq").desc())
    following = order.rowsBetween(Window.unboundedPreceding, -1)
    # Copies of a line are neighbours in this order. The first has only later lines before it.
    copy = (F.count(F.lit(1)).over(following) > 0) & F.lag("seq").over(order).eqNullSafe(F.col("seq"))
    local = lines.withColumn("_answer", answer).select(
        "*", F.last("_answer", ignorenulls=True).over(following).alias("_local"), (copy if dedupe else F.lit(False)).alias("_copy")
    ).filter(~F.col("_copy"))

    paired = local.join(carry, on=keys, how="left")
    found = F.when(
        F.col("is_request") & F.col("event_provider").isNotNull(),
        F.coalesce(F.col("_local"), F.col("_later")),
    )
    paired = paired.withColumn("_found", found)
    duration = (F.unix_millis(F.col("_found.rtime")) - F.unix_millis(F.col("event_time"))).cast("double")
    return (
        paired.withColumn("response_seq", F.col("_found.rseq"))
        .withColumn("response_time", F.col("_found.rtime"))
        .withColumn("duration_ms", duration)
        .drop("_chunk", "_answer", "_local", "_copy", "_later", "_found")
    )


def pairing_rows(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every client line with its pairing outcome, before incomplete calls go."""
    check_log_columns(lines)
    client = with_event_time(client_lines(lines))
    return pair_calls(client, chunk=chunk)


def completed_calls(paired: DataFrame) -> DataFrame:
    """Keep requests that found a response and have a duration (zero and negative kept)."""
    return paired.filter(F.col("is_request") & F.col("duration_ms").isNotNull())


def prepare_calls(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Raw log lines to the call table.

    Client lines, line times and callees, pairing, then only timed requests.
    ``timestamp`` becomes the request's line time; every other column comes
    from the request line, extra input columns included.
    """
    check_log_columns(lines)
    original = list(lines.columns)
    paired = pairing_rows(lines, chunk=chunk)
    calls = completed_calls(paired).withColumn("timestamp", F.col("event_time"))
    calls = with_callee(calls)
    ordered = [c for c in original if c != "callee"] + ["callee", "duration_ms"]
    return calls.select(*ordered)
