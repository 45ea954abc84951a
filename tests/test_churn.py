"""Churn risk against a solver of its own, on customers made up for the test."""

import math

import numpy as np
import pytest

from tabulo.plans import churn
from tabulo.plans.customers import CustomerAnalytics
from tabulo.sources.customers import CUSTOMER_COLUMNS

SCHEMA = "customer_id long, " + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)


@pytest.fixture(scope="module")
def customers(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(300):
        late, app = int(rng.integers(0, 9)), rng.random() < 0.5
        left = rng.random() < 1 / (1 + math.exp(3 - 0.7 * late - app))
        rows.append((
            i // 2, str(rng.integers(18, 90)), "M", f"{rng.lognormal(8, 1):.2f}", f"{rng.lognormal(9, 2):.2f}", str(rng.integers(300, 850)), "Sim",
            "Corrente", "Sim" if app else "nao", "Sim" if i % 3 else "Não", str(rng.integers(0, 10)), str(rng.integers(0, 60)), "10.5",
            None if i % 50 == 0 else str(late), "talvez" if i % 20 == 1 else "Sim" if left else "Não",
        ))
    return spark.createDataFrame([*rows, rows[7], rows[7]], SCHEMA).repartition(4)


def newton(x, y):
    """Weights and mean, spread of the features, by Newton's method on the penalised loss."""
    mean, spread = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.column_stack([np.ones(len(x)), (x - mean) / np.where(spread > 1e-9, spread, np.inf)])
    w, penalty = np.zeros(z.shape[1]), 0.01 * np.eye(z.shape[1])
    penalty[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(z) + penalty + 1e-12 * np.eye(len(w)), z.T @ (p - y) / len(z) + penalty @ w)
    return lambda new: 1 / (1 + np.exp(-np.column_stack([np.ones(len(new)), (new - mean) / np.where(spread > 1e-9, spread, np.inf)]) @ w))


def test_risk_equals_the_unique_best_fit(customers):
    prepared = CustomerAnalytics(customers).prepare()
    table = churn.churn_features(prepared).toPandas()
    x, y = table[list(churn.FEATURES)].to_numpy(float), table["left"].to_numpy(float)
    known = ~np.isnan(x).any(axis=1)
    predict = newton(x[known & ~np.isnan(y)], y[known & ~np.isnan(y)])
    want = sorted(zip(table["customer_id"][known], predict(x[known])))
    found = churn.risk_scores(prepared).toPandas()
    assert len(found) == len(table) and found["risco_churn"].isna().sum() == (~known).sum()
    found = found.dropna().sort_values(["customer_id", "risco_churn"])
    np.testing.assert_allclose(found["risco_churn"], [r for _, r in want], rtol=1e-4)


def test_quality_is_measured_on_unseen_customers(customers):
    prepared = CustomerAnalytics(customers).prepare()
    table = churn.churn_features(prepared).toPandas().dropna()
    found = {r["grupo"]: r for r in churn.model_quality(prepared).collect()}
    assert sorted(found) == list(range(5))
    for group, r in found.items():
        own = table["customer_id"] % 5 == group
        x, y = table[list(churn.FEATURES)].to_numpy(float), table["left"].to_numpy(float)
        p, y, base = newton(x[~own], y[~own])(x[own]), y[own], y[~own].mean()
        pairs = [(a > b) + (a == b) / 2 for a in p[y == 1].round(12) for b in p[y == 0].round(12)]
        assert (r["clientes"], r["evadidos"]) == (own.sum(), y.sum())
        np.testing.assert_allclose(
            [r["previstos"], r["auc"], r["log_loss"], r["log_loss_base"]],
            [p.sum(), np.mean(pairs), -np.log(np.where(y == 1, p, 1 - p)).mean(), -np.log(np.where(y == 1, base, 1 - base)).mean()], rtol=1e-4,
        )


def test_one_known_outcome_gives_no_risk(customers):
    prepared = CustomerAnalytics(customers.filter("churn = 'Sim'")).prepare()
    assert churn.risk_scores(prepared).filter("risco_churn is not null").count() == 0
    assert churn.model_quality(prepared).filter("auc is null and log_loss is null and previstos is null").count() == 5
    assert churn.risk_scores(prepared.limit(0)).count() == 0


def test_churn_by_app_use(spark):
    def customer(i, app, uses, left):
        return (i, *[{"usa_app_mobile": app, "numero_transacoes_mes": uses, "churn": left}.get(c) for c in CUSTOMER_COLUMNS])

    rows = [customer(1, "Sim", "1", "Sim"), customer(1, "Sim", "2", "Não"), customer(2, "Não", "9", "Sim"), customer(3, "Não", "1", None), customer(4, None, "2", "Não")]
    found = churn.churn_by_app_use(CustomerAnalytics(spark.createDataFrame(rows, SCHEMA)))
    assert {tuple(r) for r in found.collect()} == {(True, False, 2, 1, 50.0), (False, True, 1, 1, 100.0), (False, False, 0, 0, None), (None, None, 1, 0, 0.0)}
