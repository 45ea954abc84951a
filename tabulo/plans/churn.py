"""Which customers are likely to leave, how well that is predicted, and how leaving goes with using the app.

The model is a logistic regression on standardised features with a penalty on large weights. It has a
single best fit, so results don't depend on partitions or on a seed. Features are stored once, as fits read
them many times.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.operators.sink import stored
from tabulo.plans.customers import CustomerAnalytics, pct
from tabulo.sources.customers import CUSTOMER_ID

NUMBERS = (
    "idade", "renda_mensal", "saldo_conta", "score_credito", "satisfacao_geral",
    "numero_transacoes_mes", "media_valor_transacao", "atrasos_pagamento",
)
FLAGS = ("possui_cartao_credito", "usa_app_mobile", "participa_programa_fidelidade")
FEATURES = (*NUMBERS, *FLAGS)
# The sum of squared weights counts this much beside the mean log loss.
PENALTY = 0.005
GROUPS = 5


def _flag(c: str) -> Column:
    return F.when(F.col(c) == "Sim", 1.0).when(F.col(c) == "Não", 0.0)


def churn_features(prepared: DataFrame) -> DataFrame:
    """``customer_id``, the features as numbers, and ``left`` (1 for customers who left, 0 for others)."""
    numbers = [F.col(c).cast("double").alias(c) for c in NUMBERS]
    return prepared.select(CUSTOMER_ID, *numbers, *[_flag(c).alias(c) for c in FLAGS], _flag("churn").alias("left"))


def fit_log_odds(training: DataFrame) -> Column | None:
    """The log odds of leaving as an expression over the features, fitted to rows without nulls; None if they
    don't hold both customers who left and others."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training).select("features", "left")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if vectors.agg(F.count_distinct("left")).first()[0] < 2:
            return None
        # Spark halves the sum of squares, and standardises features by itself.
        regression = LogisticRegression(labelCol="left", regParam=2 * PENALTY, maxIter=500, tol=1e-12)
        model = regression.fit(vectors)
    finally:
        vectors.unpersist()
    odds = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        odds = odds + F.lit(weight) * F.col(feature)
    return odds


def risk_of(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def risk_scores(prepared: DataFrame) -> DataFrame:
    """``customer_id`` and ``risco_churn`` of every row; null if a feature is missing."""
    rows = stored(churn_features(prepared), "churn_features")
    odds = fit_log_odds(rows.dropna())
    return rows.select(CUSTOMER_ID, (F.lit(None).cast("double") if odds is None else risk_of(odds)).alias("risco_churn"))


def _ranking_quality(scored: DataFrame) -> DataFrame:
    """Per ``grupo``, the share ``auc`` of pairs of a customer who left and one who stayed in which the first
    has the higher risk; equal risks count half.

    Customers are counted by risk, and risks by a thousandth that holds them, so that cumulative counts are
    taken over a few thousand rows a group and then within each thousandth."""
    counts = scored.groupBy("grupo", "risk").agg(F.sum("left").alias("gone"), F.sum(1 - F.col("left")).alias("stayed"))
    counts = counts.withColumn("band", F.floor(F.col("risk") * 1000))
    bands = counts.groupBy("grupo", "band").agg(F.sum("stayed").alias("band_stayed"))
    lower = Window.partitionBy("grupo").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("grupo", "band", F.coalesce(F.sum("band_stayed").over(lower), F.lit(0.0)).alias("below"))
    within = Window.partitionBy("grupo", "band").orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("lower", F.coalesce(F.sum("stayed").over(within), F.lit(0.0))).join(bands, ["grupo", "band"])
    won = F.sum(F.col("gone") * (F.col("below") + F.col("lower") + F.col("stayed") / 2))
    return counts.groupBy("grupo").agg(F.try_divide(won, F.sum("gone") * F.sum("stayed")).alias("auc"))


def model_quality(prepared: DataFrame) -> DataFrame:
    """How well each of GROUPS groups of customers is predicted by a model that knows only the others.

    A customer's rows share a group. ``log_loss_base`` is what the others' share of leavers alone gives."""
    rows = stored(churn_features(prepared), "churn_features").dropna()
    rows = rows.withColumn("grupo", F.pmod(CUSTOMER_ID, F.lit(GROUPS)).cast("int"))
    totals = {r["grupo"]: (r["n"], r["gone"]) for r in rows.groupBy("grupo").agg(F.count("*").alias("n"), F.sum("left").alias("gone")).collect()}
    odds, base = F.lit(None).cast("double"), F.lit(None).cast("double")
    for group in range(GROUPS):
        fitted = fit_log_odds(rows.filter(F.col("grupo") != group))
        if fitted is not None:
            others = [totals[g] for g in totals if g != group]
            gone = sum(left for _, left in others)
            own = F.col("grupo") == group
            odds = F.when(own, fitted).otherwise(odds)
            base = F.when(own, F.lit(math.log(gone / (sum(n for n, _ in others) - gone)))).otherwise(base)

    def log_loss(log_odds: str) -> Column:
        """The mean of -ln of the probability of what happened, which never rounds to ln 0."""
        wrong = F.when(F.col("left") == 1, -F.col(log_odds)).otherwise(F.col(log_odds))
        return F.avg(F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong))))

    scored = rows.select("grupo", "left", odds.alias("odds"), base.alias("base")).withColumn("risk", risk_of(F.col("odds")))
    quality = scored.groupBy("grupo").agg(
        F.count("*").alias("clientes"), F.sum("left").alias("evadidos"), F.sum("risk").alias("previstos"),
        log_loss("odds").alias("log_loss"), log_loss("base").alias("log_loss_base"),
    )
    groups = prepared.sparkSession.range(GROUPS).select(F.col("id").cast("int").alias("grupo"))
    ranking = _ranking_quality(scored.filter("risk is not null"))
    return groups.join(quality, "grupo", "left").join(ranking, "grupo", "left").select(
        "grupo", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("clientes", "evadidos")],
        "previstos", "auc", "log_loss", "log_loss_base",
    )


def churn_by_app_use(customers: CustomerAnalytics) -> DataFrame:
    """Customers with known churn, and those who left, by app use and whether they might move to the app."""
    left = F.col("churn") == "Sim"
    return customers.engagement("churn").groupBy("usa_app", "candidato_migracao").agg(
        F.count("churn").alias("clientes"), F.count_if(left).alias("evadidos"), pct(F.count_if(left), F.count("churn")).alias("churn_pct")
    )


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_scores(CustomerAnalytics.from_parquet(spark, data_dir).prepare())


def churn_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_quality(CustomerAnalytics.from_parquet(spark, data_dir).prepare())


def churn_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_by_app_use(CustomerAnalytics.from_parquet(spark, data_dir))
