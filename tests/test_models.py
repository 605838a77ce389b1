"""Models: held-out accuracy of the risk model, exact recovery of a known trend, and the
iterative additive fit against a direct least-squares solution."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from deskpulse.operators import models
from deskpulse.sources import tables


def test_risk_model_beats_chance_on_held_out_tickets(spark, mid_dir):
    t, a = tables.tickets(spark, mid_dir), tables.agents(spark, mid_dir)
    rows = models.sla_breach_training_rows(models._opening_features(t, a))
    fold = F.pmod(F.xxhash64("ticket_id"), F.lit(5))
    model = models.fit_sla_breach_model(rows.where(fold != 0))
    scored = model.transform(rows.where(fold == 0))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.7


def test_risk_scores_every_open_ticket_once(spark, small_dir):
    t, a = tables.tickets(spark, small_dir), tables.agents(spark, small_dir)
    out = models.sla_breach_risk_model(t, a)
    open_rows = t.where(F.col("ticket_id").isNotNull() & F.col("status").isin("Open", "Escalated")).select("ticket_id").distinct().count()
    assert out.count() == open_rows
    assert out.where((F.col("breach_probability") < 0) | (F.col("breach_probability") > 1)).count() == 0


def test_forecast_recovers_a_straight_line(spark):
    # Department A opens 10 + 2k tickets in month k of 2025; department B a flat 5 a month.
    rows = []
    for k in range(12):
        rows += [("A", k)] * (10 + 2 * k) + [("B", k)] * 5
    t = spark.createDataFrame(rows, "department string, k int").select(
        F.format_string("T%d", F.monotonically_increasing_id()).alias("ticket_id"),
        "department",
        F.make_date(F.lit(2025), F.col("k") + 1, F.lit(15)).alias("open_date"),
    )
    out = {(r[0], r[1]): (r[2], r[3]) for r in models.monthly_volume_forecast(t, horizon=2).collect()}
    assert out[("A", "2026-01")] == (34.0, 2.0)
    assert out[("A", "2026-02")] == (36.0, 2.0)
    assert out[("B", "2026-01")] == (5.0, 0.0)


def test_additive_fit_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    agents_, cats, prios = [f"A{i}" for i in range(6)], ["x", "y", "z"], ["p", "q"]
    true_a = dict(zip(agents_, rng.normal(0, 0.5, 6)))
    true_c = dict(zip(cats, rng.normal(0, 0.5, 3)))
    true_p = dict(zip(prios, rng.normal(0, 0.5, 2)))
    data = []
    for _ in range(600):
        g, c, p = agents_[rng.integers(6)], cats[rng.integers(3)], prios[rng.integers(2)]
        data.append((g, c, p, float(3 + true_a[g] + true_c[c] + true_p[p] + rng.normal(0, 0.3))))
    cells = spark.createDataFrame(data, "agent_id string, category string, priority string, y double").groupBy(
        "agent_id", "category", "priority"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
    lam = 5.0
    mean, agent_fx, _, _ = models.fit_additive_satisfaction(cells, iterations=40, agent_shrinkage=lam)
    got = {r[0]: r[1] for r in agent_fx.collect()}
    # Direct solution of the same penalised least-squares problem (mean fixed at the overall mean).
    y = np.array([d[3] for d in data]) - mean
    cols = [("a", g) for g in agents_] + [("c", c) for c in cats] + [("p", p) for p in prios]
    X = np.array([[1.0 if (k == "a" and v == d[0]) or (k == "c" and v == d[1]) or (k == "p" and v == d[2]) else 0.0
                   for k, v in cols] for d in data])
    penalty = np.zeros((len(agents_), len(cols)))
    for i in range(len(agents_)):
        penalty[i, i] = np.sqrt(lam)
    beta = np.linalg.lstsq(np.vstack([X, penalty]), np.concatenate([y, np.zeros(len(agents_))]), rcond=None)[0]
    for i, g in enumerate(agents_):
        assert abs(got[g] - beta[i]) < 1e-3


def test_adjusted_ranking_is_a_permutation(spark, small_dir):
    t, a = tables.tickets(spark, small_dir), tables.agents(spark, small_dir)
    out = models.adjusted_agent_ranking(t, a).collect()
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
    scores = [r["adjusted_satisfaction"] for r in sorted(out, key=lambda r: r["rank"])]
    assert scores == sorted(scores, reverse=True)
