"""Customer queries whose exact output is not fixed: checked by their laws and by brute force."""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulo.operators.quantiles import approx_quantiles, exact_median, exact_quantiles, most_frequent
from tabulo.operators.sink import latest_run, published_folder, read_published
from tabulo.plans import customers
from tabulo.plans.customers import KMEANS_FEATURES, CustomerAnalytics


@pytest.fixture(scope="module")
def analytics(spark, sf_mid):
    return CustomerAnalytics.from_parquet(spark, sf_mid)


def test_exact_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up values for the test: heavy ties plus a long tail.
    values = list(rng.integers(0, 20, 3000)) + [5] * 2000 + list(rng.integers(0, 10**6, 500))
    df = spark.createDataFrame([(int(v),) for v in values], "v long").repartition(7)
    qs = [Fraction(1, 3), Fraction(1, 2), Fraction(2, 3), Fraction(0), Fraction(1)]
    got = exact_quantiles(df, "v", qs, accuracy=1000)
    want = [float(np.quantile(np.array(values, dtype=float), float(q), method="linear")) for q in qs]
    assert got == pytest.approx(want, rel=0, abs=1e-9)


def test_exact_median_decimal_and_empty(spark):
    df = spark.createDataFrame([(Decimal("1.10"),), (Decimal("2.25"),), (None,)], "v decimal(16,2)")
    assert exact_median(df, "v") == Decimal("1.675")
    assert exact_median(df.filter("v is null"), "v") is None


def test_most_frequent_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "v string")
    assert most_frequent(df, "v") == "a"


def test_kmeans_laws(analytics):
    c = analytics.clustered()
    feats = list(KMEANS_FEATURES)
    rows = c.select("cluster", *[F.col(f).cast("double") for f in feats]).toPandas()
    complete = rows.dropna(subset=feats)
    assert rows["cluster"].isna().sum() == len(rows) - len(complete)
    assert complete["cluster"].notna().all()
    x = complete[feats].to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mean) / std
    labels = complete["cluster"].to_numpy().astype(int)
    assert set(labels) == {0, 1, 2}
    centers = np.array([z[labels == k].mean(axis=0) for k in range(3)])
    d = ((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels]
    assert (own <= d.min(axis=1) + 1e-6).all()
    incomes = [complete.loc[labels == k, "renda_mensal"].mean() for k in range(3)]
    assert incomes == sorted(incomes)
    key = complete[feats].astype(str).agg("|".join, axis=1)
    assert (complete.assign(k=key).groupby("k")["cluster"].nunique() == 1).all()


def test_cluster_profile_laws(analytics):
    prof = analytics.cluster_profile().orderBy("cluster").toPandas()
    assert list(prof["renda_media"]) == sorted(prof["renda_media"])
    prepared = analytics.prepare()
    complete = prepared.dropna(subset=list(KMEANS_FEATURES)).count()
    assert prof["clientes"].sum() == complete


def test_financial_segments_approx_within_bounds(analytics):
    exact = {r["segmento_financeiro"]: r for r in analytics.financial_segments().collect()}
    approx = {r["segmento_financeiro"]: r for r in analytics.financial_segments(approx=True).collect()}
    incomes = analytics.prepare().filter("renda_mensal is not null")
    n = incomes.count()
    c1, c2 = analytics.income_cuts_approx()
    ties = incomes.filter((F.col("renda_mensal") == c1) | (F.col("renda_mensal") == c2)).count()
    for seg in exact:
        assert abs(exact[seg]["clientes"] - approx[seg]["clientes"]) <= 0.002 * n + ties
        assert approx[seg]["renda_media"] == pytest.approx(exact[seg]["renda_media"], rel=0.01)
    order = ["Básico", "Intermediário", "Premium"]
    for lo, hi in zip(order, order[1:]):
        assert approx[lo]["renda_max"] < approx[hi]["renda_min"]


def test_migration_candidates_approx_is_exact_for_its_threshold(analytics):
    tx = analytics.prepare().filter("numero_transacoes_mes is not null")
    n = tx.count()
    m = approx_quantiles(analytics.prepare(), "numero_transacoes_mes", [0.5], 10_000)[0]
    below = tx.filter(F.col("numero_transacoes_mes") < m).count()
    equal = tx.filter(F.col("numero_transacoes_mes") == m).count()
    target = (n - 1) / 2
    assert below - 0.001 * n <= target <= below + equal - 1 + 0.001 * n
    got = analytics.migration_candidates(approx=True)
    want = analytics.prepare().filter(
        (F.col("usa_app_mobile") == "Não") & (F.col("numero_transacoes_mes") > m)
    )
    assert got.count() == want.count()


def test_validation_counts_add_up(analytics):
    total = analytics.raw.count()
    for r in analytics.validation_counts().collect():
        assert r["filled_rows"] + r["invalid_rows"] + r["missing_rows"] == total


def test_standardising_a_documented_label_keeps_it(spark):
    from tabulo.plans.customers import LABELS, standard_label

    for column, mapping in LABELS.items():
        labels = sorted(set(mapping.values()))
        df = spark.createDataFrame([(v,) for v in labels], "v string")
        assert [r[0] for r in df.select(standard_label(column, F.col("v"))).collect()] == labels


def test_prepare_rules_on_made_up_rows(spark):
    # Made-up export rows for the test, with out-of-range, misspelled and padded cells.
    cols = ["customer_id", "idade", "genero", "renda_mensal", "saldo_conta", "score_credito", "possui_cartao_credito",
            "tipo_conta", "usa_app_mobile", "participa_programa_fidelidade", "satisfacao_geral",
            "numero_transacoes_mes", "media_valor_transacao", "atrasos_pagamento", "churn"]
    rows = [
        (1, "17", " m", "10.005", "-1", "851", "S", "poupanca", " SIM", "nao", "11", "3", "1.234,56", "0", "Não"),
        (2, "25.0", "F", "1234", "0", "300", "Sim", "Investimento", "Não", "Sim", "10", "-2", "5", "NA", "sim"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'customer_id' else 'string'}" for c in cols))
    got = {r["customer_id"]: r for r in CustomerAnalytics(df).prepare().collect()}
    a, b = got[1], got[2]
    assert (a["idade"], a["genero"], a["renda_mensal"], a["saldo_conta"], a["score_credito"]) == (None, "M", Decimal("10.01"), None, None)
    assert (a["possui_cartao_credito"], a["tipo_conta"], a["usa_app_mobile"], a["satisfacao_geral"]) == (None, "Poupança", "Sim", None)
    assert a["broken_rules"] == ["idade", "saldo_conta", "score_credito", "possui_cartao_credito", "satisfacao_geral", "media_valor_transacao"]
    assert (b["idade"], b["tipo_conta"], b["numero_transacoes_mes"], b["atrasos_pagamento"], b["churn"]) == (25, None, None, None, "Sim")
    assert b["broken_rules"] == ["tipo_conta", "numero_transacoes_mes"]


def test_nps_example(spark):
    from tabulo.plans.customers import CustomerAnalytics as CA

    df = spark.createDataFrame([(s,) for s in (10, 9, 8, 6, None)], "satisfacao_geral int")
    row = df.agg(*CA._nps_aggs()).first()
    assert (row["respondentes"], row["promotores"], row["detratores"], row["nps"]) == (4, 2, 1, 25.0)


def test_segmentation_parses_the_export_once(spark, sf_small, monkeypatch):
    """Its many steps start from the prepared rows as they were written."""
    used = []
    monkeypatch.setattr(CustomerAnalytics, "tokens_nulled", lambda self, f=CustomerAnalytics.tokens_nulled: used.append(1) or f(self))
    segmented = customers.customer_segmentation_analysis(spark, sf_small)
    assert len(used) == 1
    assert segmented.count() == CustomerAnalytics.from_parquet(spark, sf_small).raw.count()


def test_analyses_publish_their_results(spark, sf_small):
    customers.digital_engagement_analysis(spark, sf_small)
    folder = published_folder(spark)
    adoption = CustomerAnalytics.from_parquet(spark, sf_small).app_adoption()
    published = read_published(spark, folder, "app_adoption", adoption.schema)
    assert sorted(map(str, published.collect())) == sorted(map(str, adoption.collect()))
    for name in ("app_transaction_correlation", "transactions_by_app_use", "digital_migration_candidates"):
        assert latest_run(spark, folder, name)
