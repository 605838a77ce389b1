"""Models over the ticket table: SLA-breach risk, volume forecast, adjusted agent ranking.

All three are fitted by Spark itself.  Training reads sufficient statistics or
feature vectors produced by distributed aggregations; nothing is collected
except model coefficients, whose size is fixed by the model, not the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import is_present, nan_to_null
from deskpulse.operators.joins import global_rank, lookup_join
from deskpulse.session import new_work_dir

OPEN_STATUSES = ("Open", "Escalated")
RISK_FEATURES = ("department", "category", "priority", "agent_seniority", "agent_department", "open_weekday")


def _opening_features(t: DataFrame, a: DataFrame) -> DataFrame:
    """What is known when a ticket is opened: its own fields and its agent's seniority and team."""
    dim = a.select(
        "agent_id",
        F.col("seniority").alias("agent_seniority"),
        F.col("department").alias("agent_department"),
    )
    base = t.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", "department", "category", "priority", "status", "open_date", "agent_id",
        "resolution_days", "sla_met",
    )
    joined = lookup_join(base, dim, "agent_id", how="left")
    filled = [F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in RISK_FEATURES if c != "open_weekday"]
    return joined.select(
        "ticket_id", "status", "open_date", "resolution_days", "sla_met", *filled,
        F.coalesce(F.dayofweek("open_date").cast("string"), F.lit("(missing)")).alias("open_weekday"),
    )


def sla_breach_training_rows(features: DataFrame) -> DataFrame:
    """Resolved tickets with a resolution time, whose SLA outcome is known; label 1 = breached."""
    return features.where((F.col("status") == "Resolved") & is_present("resolution_days")).withColumn(
        "label", (F.col("sla_met") == 0).cast("double")
    )


def fit_sla_breach_model(training: DataFrame, num_features: int = 1 << 12, reg: float = 0.01, max_iter: int = 25):
    """Logistic regression on hashed categorical features (bounded width for any vocabulary)."""
    hasher = FeatureHasher(
        inputCols=list(RISK_FEATURES), outputCol="features", numFeatures=num_features,
        categoricalCols=list(RISK_FEATURES),
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr]).fit(training)


def sla_breach_risk_model(t: DataFrame, a: DataFrame) -> DataFrame:
    """Chance that each open ticket (status Open or Escalated) misses its SLA.

    Trained on tickets with a known outcome; scored from opening-time facts
    only (department, category, priority, weekday opened, agent seniority and
    team), so no resolution information leaks into the score.  A ticket with
    several open rows is scored once, by its latest and then greatest row, and
    none of its rows is trained on.
    """
    features = _opening_features(t, a)
    is_open = F.col("status").isin(*OPEN_STATUSES)
    columns = [c for c in features.columns if c != "ticket_id"]
    latest = F.max(F.struct("open_date", *[c for c in columns if c != "open_date"])).alias("row")
    open_tickets = features.where(is_open).groupBy("ticket_id").agg(latest).select("ticket_id", "row.*")
    settled = features.join(features.where(is_open).select("ticket_id"), "ticket_id", "left_anti")
    model = fit_sla_breach_model(sla_breach_training_rows(settled))
    scored = model.transform(open_tickets)
    return scored.select(
        "ticket_id", "status", "department", "category", "priority", "open_date",
        F.round(vector_to_array("probability")[1], 4).alias("breach_probability"),
    )


def monthly_volume_forecast(t: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast tickets per department for the ``horizon`` months after the last month opened.

    A straight-line trend per department, fitted by least squares from running
    sums over its monthly counts (one aggregation; no task holds a
    department's raw rows).  Months without tickets count as zero between a
    department's first month and the end of the span.  Forecasts are floored
    at zero.
    """
    month_no = F.year("open_date") * 12 + F.month("open_date") - 1
    monthly = (
        t.where(F.col("open_date").isNotNull() & F.col("ticket_id").isNotNull())
        .groupBy("department", month_no.alias("x"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    last_x = monthly.agg(F.max("x")).first()[0]
    if last_x is None:
        return t.sparkSession.createDataFrame(
            [], "department string, month string, forecast_tickets double, trend_per_month double"
        )
    per_dept = monthly.groupBy("department").agg(
        F.min("x").alias("first_x"),
        F.sum("tickets").cast("double").alias("sy"),
        F.sum(F.col("x") * F.col("tickets")).cast("double").alias("sxy"),
    )
    # Sums of x and x^2 over every month of the department's range, zero-count months included.
    first, last = F.col("first_x").cast("double"), F.lit(float(last_x))
    n = last - first + 1
    sx = (first + last) * n / 2.0
    sxx = (last * (last + 1) * (2 * last + 1) - (first - 1) * first * (2 * first - 1)) / 6.0
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = per_dept.select("department", slope.alias("slope"), ((F.col("sy") - slope * sx) / n).alias("intercept"))
    ahead = fitted.withColumn("x", F.explode(F.sequence(F.lit(last_x + 1), F.lit(last_x + horizon))))
    month_label = F.format_string("%04d-%02d", F.floor(F.col("x") / 12).cast("int"), (F.col("x") % 12 + 1).cast("int"))
    return ahead.select(
        "department",
        month_label.alias("month"),
        F.round(F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("x")), 1).alias("forecast_tickets"),
        F.round("slope", 3).alias("trend_per_month"),
    )


def satisfaction_cells(t: DataFrame) -> DataFrame:
    """Sufficient statistics of rated tickets per (agent, category, priority) cell.

    The additive model only needs each cell's count and score sum, so the
    fitting loop runs on cells, not tickets; a shared queue agent with a huge
    share of tickets contributes at most one row per category and priority.
    """
    score = nan_to_null("satisfaction_score")
    return (
        t.where(score.isNotNull() & F.col("agent_id").isNotNull())
        .groupBy("agent_id", "category", "priority")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("s"))
    )


def fit_additive_satisfaction(cells: DataFrame, iterations: int = 10, agent_shrinkage: float = 5.0):
    """Backfit score = mean + agent + category + priority effects on the cells.

    Each sweep sets one factor's effects to the weighted mean residual of its
    cells (agent effects shrunk towards zero by ``agent_shrinkage`` pseudo
    tickets).  Cells and every new effect table are written as tables in a
    fresh folder under the shared checkpoint folder and read back: this cuts
    the lineage and gives the optimizer real sizes (a checkpoint would carry
    the compounding join-size estimates of earlier sweeps along).  Returns
    (overall mean, agent, category and priority effect tables).
    """
    spark = cells.sparkSession
    work = new_work_dir(spark, "additive_fit")
    step = iter(range(1_000_000))

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{work}/{next(step)}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    totals = cells.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    mean = (totals["s"] or 0.0) / totals["n"] if totals["n"] else 0.0
    cells = materialize(cells.withColumn("y", F.col("s") / F.col("n") - F.lit(mean)))

    def zero(key: str) -> DataFrame:
        return cells.select(key).distinct().withColumn(f"e_{key}", F.lit(0.0))

    effects = {k: zero(k) for k in ("agent_id", "category", "priority")}
    shrink = {"agent_id": agent_shrinkage, "category": 0.0, "priority": 0.0}
    for _ in range(iterations):
        for key in ("agent_id", "category", "priority"):
            others = [k for k in effects if k != key]
            joined = cells
            for other in others:
                same = F.col(f"left.{other}").eqNullSafe(F.col(f"right.{other}"))  # a missing value has an effect of its own
                joined = joined.alias("left").join(effects[other].alias("right"), same, "left").select("left.*", f"e_{other}")
            residual = F.col("y") - sum(F.coalesce(F.col(f"e_{o}"), F.lit(0.0)) for o in others)
            effects[key] = materialize(
                joined.groupBy(key).agg(
                    (F.sum(F.col("n") * residual) / (F.sum("n") + F.lit(shrink[key]))).alias(f"e_{key}")
                )
            )
    return mean, effects["agent_id"], effects["category"], effects["priority"]


def adjusted_agent_ranking(t: DataFrame, a: DataFrame, iterations: int = 6) -> DataFrame:
    """Agents ranked by satisfaction adjusted for their mix of categories and priorities.

    adjusted_satisfaction = overall mean + the agent's fitted effect, where
    category and priority effects absorb how easy or hard an agent's tickets
    are.  Only agents with rated tickets are ranked.
    """
    cells = satisfaction_cells(t)
    mean, agent_effects, _, _ = fit_additive_satisfaction(cells, iterations)
    raw = cells.groupBy("agent_id").agg(F.sum("n").alias("rated_tickets"), (F.sum("s") / F.sum("n")).alias("raw"))
    ranked = (
        raw.join(agent_effects, on="agent_id", how="inner")
        .join(a.select("agent_id", "agent_name", "seniority"), on="agent_id", how="inner")
        .select(
            "agent_id", "agent_name", "seniority", "rated_tickets",
            F.round("raw", 2).alias("avg_satisfaction"),
            F.round(F.lit(mean) + F.col("e_agent_id"), 3).alias("adjusted_satisfaction"),
        )
    )
    return global_rank(ranked, [F.desc("adjusted_satisfaction"), F.asc("agent_id")])

