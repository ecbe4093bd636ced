"""A robust latency baseline per edge and hour of day, and the calls that stray from it.

The model learns, for every caller-callee edge and UTC hour of day, the median
latency and the median absolute deviation (MAD) from it, both from mergeable
quantile sketches. An hour's baseline is blended with the edge's all-day one, with
weight ``n / (n + prior_calls)`` for an hour of ``n`` calls. A call is anomalous when its robust z-score,
``(duration - median) / (1.4826 * MAD)``, exceeds the threshold in size
(Iglewicz and Hoaglin's modified z-score).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE = ["service_name", "callee"]


def _hour_of_day(ts: str) -> F.Column:
    return (F.floor(F.unix_millis(F.col(ts)) / 3_600_000) % 24).cast("int")


def _baseline(timed: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    med = timed.groupBy(*keys).agg(
        F.percentile_approx("duration_ms", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("n")
    )
    dev = timed.join(med, keys).withColumn("_dev", F.abs(F.col("duration_ms") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("mad"))
    return med.join(mad, keys)


def latency_baselines(calls: DataFrame, prior_calls: int = 20, accuracy: int = 10000) -> DataFrame:
    """Median and MAD per edge and hour of day, blended with the edge's all-day values."""
    timed = _timed(calls)
    hourly = _baseline(timed, EDGE + ["hour_of_day"], accuracy)
    edge = _baseline(timed, EDGE, accuracy).select(
        *EDGE, F.col("median").alias("_e_median"), F.col("mad").alias("_e_mad")
    )
    own = F.col("n") / (F.col("n") + prior_calls)
    return hourly.join(edge, EDGE).select(
        *EDGE,
        "hour_of_day",
        "n",
        (own * F.col("median") + (1 - own) * F.col("_e_median")).alias("baseline_ms"),
        (own * F.col("mad") + (1 - own) * F.col("_e_mad")).alias("mad_ms"),
    )


def _timed(calls: DataFrame) -> DataFrame:
    return calls.filter(
        F.col("service_name").isNotNull()
        & F.col("callee").isNotNull()
        & F.col("duration_ms").isNotNull()
        & F.col("timestamp").isNotNull()
    ).withColumn("hour_of_day", _hour_of_day("timestamp"))


def flag_latency_anomalies(
    calls: DataFrame, threshold: float = 3.5, prior_calls: int = 20, accuracy: int = 10000
) -> DataFrame:
    """Every timed call on an edge with its baseline, robust z-score and anomaly flag.

    A zero MAD (most calls identical) scores any different value as anomalous
    and equal values as 0.
    """
    model = latency_baselines(calls, prior_calls, accuracy)
    scored = _timed(calls).join(model, EDGE + ["hour_of_day"])
    diff = F.col("duration_ms") - F.col("baseline_ms")
    scale = F.col("mad_ms") * 1.4826
    z = F.when(scale > 0, diff / scale).when(diff == 0, F.lit(0.0))
    return scored.select(
        "seq",
        *EDGE,
        "event_code",
        "hour_of_day",
        "duration_ms",
        "baseline_ms",
        "mad_ms",
        z.alias("robust_z"),
        F.coalesce(F.abs(z) > threshold, F.lit(True)).alias("anomalous"),
    )
