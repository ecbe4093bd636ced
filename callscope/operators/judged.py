"""Which calls are too slow or too fast for their edge and time of day, learnt from people's verdicts.

On a logarithmic scale an edge's latency follows a level and a daily wave. Both come from
all its calls, judged or not, without those far off the wave. Edges with few calls lean
on the others: their wave is drawn towards the common one, and their spread towards the
common spread. Verdicts only set the cut, the distance from the wave, in spreads, from
which a call counts as anomalous. A judged call's cut comes from the verdicts on other
calls, so that verdicts can measure the result.

Calls are counted once per edge, half hour of the day and latency step. The waves are
fitted to these counts, whose number does not grow with the calls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.session import materialize

DAY_MS, SLOTS, STEP = 86_400_000, 48, 0.05
#: Rounds of fitting; calls further than TRIM spreads from the last round's wave don't count.
ROUNDS, TRIM = 4, 3.0
#: How many calls the common level, wave and spread are worth against an edge's own.
LEVEL_CALLS, WAVE_CALLS, SPREAD_CALLS = 0.1, 2.0, 20.0
#: Cuts that are tried are this far apart; NO_VERDICTS is the cut without any.
CUT_STEP, MOST_CUTS, NO_VERDICTS = 0.1, 500, 4.0
FOLDS, ALL_VERDICTS = 5, -1
WAVE = ["level", "cosine", "sine", "spread"]


@dataclass
class LatencyModel:
    """What was learnt, as tables: the wave of every edge, the common one, and the cut of every fold."""

    edges: DataFrame
    common: DataFrame
    cuts: DataFrame

    def save(self, target: str) -> None:
        for name in ("edges", "common", "cuts"):
            getattr(self, name).write.mode("overwrite").parquet(f"{target}/{name}")


def load_model(spark: SparkSession, target: str) -> LatencyModel:
    """A model that :meth:`LatencyModel.save` wrote."""
    return LatencyModel(*(spark.read.parquet(f"{target}/{name}") for name in ("edges", "common", "cuts")))


def _placed(calls: DataFrame) -> DataFrame:
    """Add the edge, the logarithm of the latency and the time of day as a point on a circle."""
    latency = F.when(F.col("duration_ms").isNotNull(), F.least(F.greatest("duration_ms", F.lit(1e-3)), F.lit(1e15)))
    angle = F.coalesce(F.pmod(F.unix_millis("started_at"), F.lit(DAY_MS)), F.lit(0)) * (2 * 3.141592653589793 / DAY_MS)
    return calls.withColumns({"edge": F.struct("service_name", "callee"), "log_ms": F.log(latency), "angle": angle})


def _wave(c: Column, s: Column) -> Column:
    return F.col("level") + F.col("cosine") * c + F.col("sine") * s


def _solved(a: list[list[Column]], b: list[Column]) -> list[Column]:
    """The solution of three linear equations by Cramer's rule."""
    def det(m: list[list[Column]]) -> Column:
        return sum((m[0][k] * (m[1][(k + 1) % 3] * m[2][(k + 2) % 3] - m[1][(k + 2) % 3] * m[2][(k + 1) % 3]) for k in range(1, 3)),
                   m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1]))

    return [det([[b[r] if c == k else a[r][c] for c in range(3)] for r in range(3)]) / det(a) for k in range(3)]


def _fit(cells: DataFrame, edges: DataFrame | None, common: DataFrame | None, name: str) -> tuple[DataFrame, DataFrame]:
    """One round: waves of all edges and the common one, from the calls near the last round's waves."""
    c, s, y, n = F.cos("angle"), F.sin("angle"), F.col("log_ms"), F.col("n")
    left = y * 0
    if edges is not None:
        cells = cells.join(edges, "edge")
        left = y - _wave(c, s)
        cells = cells.filter(F.abs(left) <= TRIM * F.col("spread"))
    terms = {"one": F.lit(1.0), "c": c, "s": s, "y": y, "cc": c * c, "cs": c * s, "ss": s * s, "cy": c * y, "sy": s * y, "rr": left * left}
    sums, _ = materialize(cells.groupBy("edge").agg(*(F.sum(n * t).alias(k) for k, t in terms.items())), name)

    def pooled(a: str, b: str, both: str) -> Column:
        """Covariance within edges, summed over them."""
        return F.sum(F.col(both) - F.col(a) * F.col(b) / F.col("one"))

    small = F.lit(1e-9)
    whole = sums.agg(
        (F.sum("y") / F.sum("one")).alias("level"), F.sum("one").alias("calls"), F.sum("rr").alias("rr"),
        (pooled("c", "c", "cc") + small).alias("cc"), pooled("c", "s", "cs").alias("cs"), (pooled("s", "s", "ss") + small).alias("ss"),
        pooled("c", "y", "cy").alias("cy"), pooled("s", "y", "sy").alias("sy"),
    )
    det = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    spread = F.lit(1.0) if edges is None else F.greatest(F.sqrt(F.col("rr") / F.col("calls")), F.lit(0.01))
    common = whole.filter("calls > 0").select(
        "level", ((F.col("cy") * F.col("ss") - F.col("sy") * F.col("cs")) / det).alias("cosine"),
        ((F.col("sy") * F.col("cc") - F.col("cy") * F.col("cs")) / det).alias("sine"), spread.alias("spread"),
    )
    shared = sums.crossJoin(F.broadcast(common.toDF(*(f"all_{w}" for w in WAVE))))
    drawn = [F.lit(LEVEL_CALLS), F.lit(WAVE_CALLS), F.lit(WAVE_CALLS)]
    a = [[F.col(x) for x in row] for row in (("one", "c", "s"), ("c", "cc", "cs"), ("s", "cs", "ss"))]
    a = [[x + drawn[r] if r == k else x for k, x in enumerate(row)] for r, row in enumerate(a)]
    b = [F.col(x) + drawn[k] * F.col(f"all_{WAVE[k]}") for k, x in enumerate(("y", "cy", "sy"))]
    own = F.sqrt((F.col("rr") + SPREAD_CALLS * F.col("all_spread") ** 2) / (F.col("one") + SPREAD_CALLS))
    solved = [x.alias(w) for x, w in zip(_solved(a, b), WAVE)]
    return shared.select("edge", *solved, (F.col("all_spread") if edges is None else own).alias("spread")), common


def _distance(calls: DataFrame, model_edges: DataFrame, common: DataFrame) -> DataFrame:
    """Add expected_ms and the distance from it in spreads; edges without a wave take the common one."""
    own = model_edges.select("edge", *(F.col(w).alias(f"own_{w}") for w in WAVE))
    everyone = common.agg(*(F.coalesce(F.max(w), F.lit(float(w == "spread"))).alias(f"all_{w}") for w in WAVE))
    placed = _placed(calls).join(own, "edge", "left").crossJoin(F.broadcast(everyone))
    placed = placed.withColumns({w: F.coalesce(f"own_{w}", f"all_{w}") for w in WAVE})
    placed = placed.withColumn("expected", _wave(F.cos("angle"), F.sin("angle")))
    return placed.select(
        *calls.columns, F.exp(F.least(F.greatest("expected", F.lit(-700.0)), F.lit(700.0))).alias("expected_ms"),
        (F.abs(F.col("log_ms") - F.col("expected")) / F.col("spread")).alias("distance"),
    )


def _fold(call_id: str = "call_id") -> Column:
    return F.pmod(F.xxhash64(call_id), F.lit(FOLDS)).cast("int")


def _cuts(judged: DataFrame) -> DataFrame:
    """For every fold, the cut that best separates the verdicts of the other folds (by F1); one for all verdicts."""
    step = F.least(F.floor(F.col("distance") / CUT_STEP), F.lit(MOST_CUTS)).cast("int")
    counts = judged.groupBy(_fold().alias("of"), step.alias("step")).agg(
        F.count(F.when(F.col("verdict") == "anomalous", 1)).alias("bad"), F.count(F.lit(1)).alias("n")
    )
    every = F.array(*map(F.lit, [ALL_VERDICTS, *range(FOLDS)]))
    others = counts.withColumn("fold", F.explode(every)).filter("fold <> of").groupBy("fold", "step").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    above = Window.partitionBy("fold").orderBy(F.col("step").desc())
    share = 2 * F.sum("bad").over(above) / (F.sum("n").over(above) + F.sum("bad").over(Window.partitionBy("fold")))
    best = others.withColumn("f1", share).filter("f1 > 0").groupBy("fold").agg(F.max_by("step", F.struct("f1", "step")).alias("step"))
    return best.select("fold", (F.col("step") * CUT_STEP).alias("cut"))


def learn_latency(calls: DataFrame) -> LatencyModel:
    """Learn from calls (call_id, started_at, service_name, callee, duration_ms, verdict).

    Only the verdicts ``normal`` and ``anomalous`` count. Calls without a duration teach
    nothing; a missing name is a name of its own.
    """
    slot = (F.floor(F.col("angle") * (SLOTS / (2 * 3.141592653589793))) + 0.5) * (2 * 3.141592653589793 / SLOTS)
    timed = _placed(calls.filter(F.col("duration_ms").isNotNull()))
    cells = timed.groupBy("edge", slot.alias("angle"), (F.round(F.col("log_ms") / STEP) * STEP).alias("log_ms")).agg(F.count(F.lit(1)).alias("n"))
    cells, _ = materialize(cells, "latency-cells")
    edges = common = None
    for n in range(ROUNDS):
        edges, common = _fit(cells, edges, common, f"latency-wave-{n}")
    judged = calls.filter(F.col("verdict").isin("normal", "anomalous") & F.col("duration_ms").isNotNull())
    return LatencyModel(edges, common, _cuts(_distance(judged, edges, common)))


def score_latency(calls: DataFrame, model: LatencyModel, learnt_from: bool) -> DataFrame:
    """Add expected_ms, score (0 to 1) and anomalous (a score of at least 0.5) to every call.

    ``learnt_from`` says that these are the calls that the model learnt from: each is then
    scored with the cut from other calls' verdicts. Score and anomalous are null without a duration.
    """
    fold = _fold() if learnt_from else F.lit(ALL_VERDICTS)
    scored = _distance(calls, model.edges, model.common).withColumn("fold", fold)
    d, cut = F.col("distance") ** 4, F.coalesce("cut", F.lit(NO_VERDICTS)) ** 4
    scored = scored.join(F.broadcast(model.cuts.limit(FOLDS + 1)), "fold", "left").withColumn("score", F.coalesce(d / (d + cut), F.when(d.isNotNull(), 0.0)))
    return scored.select(*calls.columns, "expected_ms", "score", (F.col("score") >= 0.5).alias("anomalous"))


def judged_report(scored: DataFrame) -> DataFrame:
    """judged, precision and recall over the judged calls with a duration, as one row."""
    bad, said = F.col("verdict") == "anomalous", F.col("anomalous")
    judged = scored.filter(F.col("verdict").isin("normal", "anomalous") & said.isNotNull())
    hits = F.count(F.when(bad & said, 1))
    return judged.agg(
        F.count(F.lit(1)).alias("judged"), (hits / F.nullif(F.count(F.when(said, 1)), F.lit(0))).alias("precision"),
        (hits / F.nullif(F.count(F.when(bad, 1)), F.lit(0))).alias("recall"),
    )
