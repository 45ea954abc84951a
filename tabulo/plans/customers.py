"""Bank-customer analytics: typing, label standardisation, validation, segmentation,
satisfaction (NPS and drivers), digital engagement, churn and behavioural clusters.

Everything is row-preserving DataFrame work or a grouped aggregation with partial
aggregation before the shuffle. The few global statistics (medians, terciles, modes) are
computed as bounded scalars first (see ``tabulo.operators.quantiles``) and then used as
literals, so no plan sorts the export or gathers a column in one task.
"""

from __future__ import annotations

import logging
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.functions.text import fold_label, money, null_if_token, strip_ws, whole_int
from tabulo.operators.joins import label_table
from tabulo.operators.quantiles import (
    approx_quantiles,
    exact_median,
    exact_quantiles,
    exact_quantiles_by_column,
    most_frequent_by_column,
)
from tabulo.operators.sink import publish_csv, published_folder, stored
from tabulo.sources.customers import (
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    INTEGER_COLUMNS,
    LABEL_COLUMNS,
    MONEY_COLUMNS,
    read_customer_table,
)
from tabulo.session import prepare_session

log = logging.getLogger(__name__)

# Documented labels: folded spelling (trimmed, lower case, no accents) -> label.
YES_NO = {"sim": "Sim", "nao": "Não"}
LABELS = {
    "genero": {"m": "M", "f": "F"},
    "tipo_conta": {"corrente": "Corrente", "poupanca": "Poupança", "salario": "Salário"},
    "possui_cartao_credito": YES_NO,
    "usa_app_mobile": YES_NO,
    "participa_programa_fidelidade": YES_NO,
    "churn": YES_NO,
}

# Inclusive validity ranges; None is an open end.
RANGES = {
    "idade": (18, 100),
    "score_credito": (300, 850),
    "satisfacao_geral": (0, 10),
    "numero_transacoes_mes": (0, None),
    "atrasos_pagamento": (0, None),
    "renda_mensal": (0, None),
    "saldo_conta": (0, None),
    "media_valor_transacao": (0, None),
}

# Age bands: label, lowest and highest age (inclusive; None is open).
AGE_BANDS = (("18-25", 18, 25), ("26-35", 26, 35), ("36-50", 36, 50), ("51-65", 51, 65), ("65+", 66, None))
SEGMENTS = ("Básico", "Intermediário", "Premium")
KMEANS_FEATURES = ("idade", "renda_mensal", "saldo_conta", "score_credito", "numero_transacoes_mes")
DRIVER_VARIABLES = (
    "idade",
    "renda_mensal",
    "saldo_conta",
    "score_credito",
    "numero_transacoes_mes",
    "media_valor_transacao",
    "atrasos_pagamento",
)


def standard_label(column: str, c: Column) -> Column:
    """The documented label of a raw spelling in `column`, or null if it is not one."""
    folded = fold_label(c)
    out = None
    for spelling, label in LABELS[column].items():
        out = F.when(folded == spelling, F.lit(label)) if out is None else out.when(folded == spelling, F.lit(label))
    return out


def in_range(c: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def age_band(c: Column | str = "idade") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = in_range(c, lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double, null when den is 0."""
    return F.try_divide(F.lit(100.0) * num, den).cast("double")


def guarded_corr(x: Column, y: Column) -> tuple[Column, Column]:
    """(pairs, Pearson r) over rows where both are present; r is null for fewer than two
    pairs or a constant side, never NaN or an error."""
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x).cast("double"), F.when(both, y).cast("double")
    pairs = F.count_if(both)
    r = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
    r = F.when((pairs >= 2) & (F.stddev_samp(xm) > 0) & (F.stddev_samp(ym) > 0), r)
    return pairs, r


def _occurring(agg: DataFrame, column: str, labels) -> DataFrame:
    """The aggregated rows of `column` whose value is one of `labels` (so never null).

    An inner join with a literal label table instead of a filter: a filter on a derived
    column would be rewritten into its whole parsing expression and evaluated again.
    """
    keep = label_table(agg.sparkSession, column, list(labels))
    return agg.join(F.broadcast(keep), column).select(*agg.columns)


def _stack(df: DataFrame, pairs: list[tuple[str, Column]], names=("agrupamento", "grupo")) -> DataFrame:
    """One row per (input row, grouping) with the grouping's name and value; nulls dropped."""
    arr = F.array(*[F.struct(F.lit(n).alias("k"), v.cast("string").alias("g")) for n, v in pairs])
    out = df.withColumn("_grp", F.explode(arr))
    out = out.withColumn(names[0], F.col("_grp.k")).withColumn(names[1], F.col("_grp.g")).drop("_grp")
    return out.filter(F.col(names[1]).isNotNull())


class CustomerAnalytics:
    """All customer jobs over one raw export (``customer_id`` + 14 text columns)."""

    def __init__(self, raw: DataFrame):
        prepare_session(raw.sparkSession)
        self.raw = raw
        self._cuts = None
        self._cuts_approx = None
        self._median_tx = None
        self._prepared = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "CustomerAnalytics":
        return cls(read_customer_table(spark, data_dir))

    # ------------------------------------------------------------ preparation

    def tokens_nulled(self) -> DataFrame:
        return self.raw.select(CUSTOMER_ID, *[null_if_token(c).alias(c) for c in CUSTOMER_COLUMNS])

    def typed(self) -> DataFrame:
        """Declared types: ints, money as decimal(16,2), labels as exact text."""
        t = self.tokens_nulled()
        cols = [F.col(CUSTOMER_ID).cast("bigint").alias(CUSTOMER_ID)]
        for c in CUSTOMER_COLUMNS:
            if c in INTEGER_COLUMNS:
                cols.append(whole_int(c).alias(c))
            elif c in MONEY_COLUMNS:
                cols.append(money(c).alias(c))
            else:
                cols.append(F.col(c))
        return t.select(*cols)

    def prepare(self) -> DataFrame:
        """Typed, standardised and validated rows; invalid values nulled and listed in
        ``broken_rules`` (column names in column order)."""
        if self._prepared is not None:
            return self._prepared
        t = self.tokens_nulled().select(CUSTOMER_ID, *[strip_ws(c).alias(c) for c in CUSTOMER_COLUMNS])
        parsed = []
        for c in CUSTOMER_COLUMNS:
            if c in INTEGER_COLUMNS:
                v = whole_int(c)
            elif c in MONEY_COLUMNS:
                v = money(c)
            else:
                v = standard_label(c, F.col(c))
            parsed += [F.col(c).isNotNull().alias(f"_given_{c}"), v.alias(c)]
        # A step of its own, as each value is needed several times from here on.
        t = t.select(CUSTOMER_ID, *parsed)
        values = [F.when(in_range(F.col(c), *RANGES[c]), F.col(c)) if c in RANGES else F.col(c) for c in CUSTOMER_COLUMNS]
        broken = F.array_compact(
            F.array(*[F.when(F.col(f"_given_{c}") & v.isNull(), F.lit(c)) for c, v in zip(CUSTOMER_COLUMNS, values)])
        )
        values = [v.alias(c) for c, v in zip(CUSTOMER_COLUMNS, values)]
        return t.select(F.col(CUSTOMER_ID).cast("bigint").alias(CUSTOMER_ID), *values, broken.alias("broken_rules"))

    def store_prepared(self) -> None:
        """Write the prepared rows once, for analyses of many steps: each would parse the whole export again."""
        self._prepared = stored(self.prepare(), "prepared_customers")

    def validation_counts(self) -> DataFrame:
        """Per column: values kept, values nulled as invalid and values missing from the start."""
        raw = self.tokens_nulled()
        prepared = self.prepare()
        both = prepared.select(
            *[F.col(c).alias(f"v_{c}") for c in CUSTOMER_COLUMNS],
            "broken_rules",
        )
        # Re-derive the raw nulls on the same rows: prepare keeps row order and count.
        aggs = []
        for c in CUSTOMER_COLUMNS:
            aggs += [
                F.count(f"v_{c}").alias(f"f_{c}"),
                F.count_if(F.array_contains("broken_rules", c)).alias(f"i_{c}"),
            ]
        a = both.agg(*aggs)
        m = raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in CUSTOMER_COLUMNS])
        stacked_a = a.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"f_{c}").alias("filled_rows"), F.col(f"i_{c}").alias("invalid_rows")) for c in CUSTOMER_COLUMNS])
            ).alias("s")
        ).select("s.*")
        stacked_m = m.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing_rows")) for c in CUSTOMER_COLUMNS])).alias("s")
        ).select("s.*")
        out = stacked_a.join(stacked_m, "column_name")
        return out.select(
            "column_name",
            F.col("filled_rows").cast("bigint"),
            F.col("invalid_rows").cast("bigint"),
            F.col("missing_rows").cast("bigint"),
        )

    def label_spellings(self) -> DataFrame:
        """Each label column's distinct raw spellings with their label and row count."""
        t = self.tokens_nulled()
        stacked = _stack(t, [(c, F.col(c)) for c in LABEL_COLUMNS], ("column_name", "raw"))
        counts = stacked.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))
        standard = None
        for c in LABEL_COLUMNS:
            cond = F.col("column_name") == c
            lab = standard_label(c, F.col("raw"))
            standard = F.when(cond, lab) if standard is None else standard.when(cond, lab)
        return counts.select("column_name", "raw", standard.alias("standard"), F.col("rows").cast("bigint"))

    def fill_missing(self) -> DataFrame:
        """Nulls filled: medians for numbers (ints rounded half away from zero, money half up
        to cents), the most frequent label for labels (ties to the smallest)."""
        p = self.prepare().drop("broken_rules")
        fills = {}
        medians = exact_quantiles_by_column(p, {c: [Fraction(1, 2)] for c in INTEGER_COLUMNS + MONEY_COLUMNS})
        for c, (med,) in medians.items():
            if med is None:
                continue
            if c in INTEGER_COLUMNS:
                fills[c] = F.lit(int(Decimal(str(med)).quantize(Decimal(1), rounding=ROUND_HALF_UP))).cast("int")
            else:
                fills[c] = F.lit(Decimal(med).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)).cast("decimal(16,2)")
        for c, mode in most_frequent_by_column(p, list(LABEL_COLUMNS)).items():
            if mode is not None:
                fills[c] = F.lit(mode)
        return p.select(
            CUSTOMER_ID, *[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c) for c in CUSTOMER_COLUMNS]
        )

    def duplicate_rows(self) -> DataFrame:
        """Customer numbers on more than one row, with their distinct rows and a conflict flag."""
        per_row = self.raw.groupBy(CUSTOMER_ID, *CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        per_id = per_row.groupBy(CUSTOMER_ID).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        return per_id.filter(F.col("rows") > 1).select(
            F.col(CUSTOMER_ID).cast("bigint"),
            F.col("rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            (F.col("distinct_rows") > 1).alias("conflict"),
        )

    # ------------------------------------------------------------ segmentation

    def income_cuts(self):
        """Exact 1/3 and 2/3 quantiles of the valid incomes."""
        if self._cuts is None:
            self._cuts = exact_quantiles(self.prepare(), "renda_mensal", [Fraction(1, 3), Fraction(2, 3)])
        return self._cuts

    def income_cuts_approx(self):
        """Sketch terciles: incomes whose rank is within 0.0001 n of n/3 and 2n/3."""
        if self._cuts_approx is None:
            self._cuts_approx = approx_quantiles(self.prepare(), "renda_mensal", [1 / 3, 2 / 3], 10_000)
        return self._cuts_approx

    @staticmethod
    def segment(c1, c2, income: Column | str = "renda_mensal") -> Column:
        x = F.col(income) if isinstance(income, str) else income
        if c1 is None:
            return F.lit(None).cast("string")
        # Incomes are whole cents, so x <= c exactly when x <= c rounded down to cents.
        c1, c2 = (c.quantize(Decimal("0.01"), rounding=ROUND_FLOOR) if isinstance(c, Decimal) else c for c in (c1, c2))
        return F.when(x <= F.lit(c1), SEGMENTS[0]).when(x <= F.lit(c2), SEGMENTS[1]).when(x.isNotNull(), SEGMENTS[2])

    def with_age_band(self) -> DataFrame:
        """Prepared rows with ``faixa_etaria``."""
        return self.prepare().withColumn("faixa_etaria", age_band())

    def labelled(self, approx: bool = False) -> DataFrame:
        """Prepared rows with ``faixa_etaria`` and ``segmento_financeiro``."""
        c1, c2 = self.income_cuts_approx() if approx else self.income_cuts()
        return self.prepare().withColumn("faixa_etaria", age_band()).withColumn(
            "segmento_financeiro", self.segment(c1, c2)
        )

    def age_band_profile(self) -> DataFrame:
        # No filter on the derived band: it would be rewritten into the whole parsing
        # expression; the join from the fixed band list drops the null group instead.
        p = self.with_age_band()
        agg = p.groupBy("faixa_etaria").agg(
            F.count(F.lit(1)).alias("clientes"),
            F.avg("renda_mensal").cast("double").alias("renda_media"),
            F.avg("score_credito").cast("double").alias("score_medio"),
            F.avg("saldo_conta").cast("double").alias("saldo_medio"),
        )
        bands = label_table(p.sparkSession, "faixa_etaria", [b[0] for b in AGE_BANDS])
        out = bands.join(agg, "faixa_etaria", "left")
        return out.select(
            "faixa_etaria", F.coalesce("clientes", F.lit(0)).cast("bigint").alias("clientes"), "renda_media", "score_medio", "saldo_medio"
        )

    def financial_segments(self, approx: bool = False) -> DataFrame:
        p = self.labelled(approx)
        agg = p.groupBy("segmento_financeiro").agg(
            F.count(F.lit(1)).alias("clientes"),
            F.avg("renda_mensal").cast("double").alias("renda_media"),
            F.min("renda_mensal").alias("renda_min"),
            F.max("renda_mensal").alias("renda_max"),
        )
        segs = label_table(p.sparkSession, "segmento_financeiro", SEGMENTS)
        out = segs.join(agg, "segmento_financeiro", "left")
        return out.select(
            "segmento_financeiro",
            F.coalesce("clientes", F.lit(0)).cast("bigint").alias("clientes"),
            "renda_media",
            F.col("renda_min").cast("decimal(16,2)"),
            F.col("renda_max").cast("decimal(16,2)"),
        )

    def account_type_profile(self) -> DataFrame:
        agg = self.prepare().groupBy("tipo_conta").agg(
            F.count(F.lit(1)).cast("bigint").alias("clientes"),
            F.avg("saldo_conta").cast("double").alias("saldo_medio"),
            F.avg("renda_mensal").cast("double").alias("renda_media"),
            F.avg("score_credito").cast("double").alias("score_medio"),
        )
        return _occurring(agg, "tipo_conta", LABELS["tipo_conta"].values())

    def clustered(self, k: int = 3, seed: int = 42, with_segments: bool = False) -> DataFrame:
        """Prepared rows with ``faixa_etaria`` and ``cluster`` (and ``segmento_financeiro`` when
        asked): K-Means on standardised features, ids ordered by the mean income of their
        members; null when a feature is missing.

        The feature vectors are persisted (memory, spilling to disk) for the iterations of
        the fit, so the export is read and parsed once; a lost executor's blocks are
        recomputed from the plan.
        """
        p = self.labelled() if with_segments else self.with_age_band()
        complete = F.lit(True)
        for c in KMEANS_FEATURES:
            complete = complete & F.col(c).isNotNull()
        full = p.filter(complete)
        rest = p.filter(~complete).withColumn("cluster", F.lit(None).cast("int"))
        feats = full.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in KMEANS_FEATURES])
        assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in KMEANS_FEATURES], outputCol="_raw")
        vec = assembler.transform(feats)
        if vec.limit(1).count() == 0:
            return rest.unionByName(full.withColumn("cluster", F.lit(None).cast("int")))
        scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec)
        scaled = scaler.transform(vec).select("_features").persist(StorageLevel.MEMORY_AND_DISK)
        kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_raw_cluster", maxIter=100, tol=1e-9)
        try:
            model = kmeans.fit(scaled)
            # A fit that used all its steps may not have converged; longer ones repeat them and go on.
            while model.summary.numIter >= kmeans.getMaxIter():
                model = kmeans.setMaxIter(4 * kmeans.getMaxIter()).fit(scaled)
        finally:
            scaled.unpersist()
        assigned = model.transform(scaler.transform(vec))
        order = assigned.groupBy("_raw_cluster").agg(F.avg("renda_mensal").alias("_m"))
        ranks = {
            r["_raw_cluster"]: i for i, r in enumerate(order.orderBy("_m", "_raw_cluster").collect())
        }
        mapping = F.create_map(*[x for kv in ranks.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        labelled = assigned.withColumn("cluster", mapping[F.col("_raw_cluster")].cast("int"))
        keep = [c for c in p.columns] + ["cluster"]
        return labelled.select(*keep).unionByName(rest.select(*keep))

    def cluster_profile(self, clustered: DataFrame | None = None) -> DataFrame:
        """Size and means of each cluster, of `clustered` rows if they are there already."""
        c = self.clustered() if clustered is None else clustered
        return c.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
            F.count(F.lit(1)).cast("bigint").alias("clientes"),
            F.avg("idade").cast("double").alias("idade_media"),
            F.avg("renda_mensal").cast("double").alias("renda_media"),
            F.avg("saldo_conta").cast("double").alias("saldo_medio"),
            F.avg("score_credito").cast("double").alias("score_medio"),
            F.avg("numero_transacoes_mes").cast("double").alias("transacoes_media"),
        )

    # ------------------------------------------------------------ satisfaction

    @staticmethod
    def _nps_aggs() -> list[Column]:
        s = F.col("satisfacao_geral")
        r, p, d = F.count(s), F.count_if(s >= 9), F.count_if(s <= 6)
        return [
            r.cast("bigint").alias("respondentes"),
            p.cast("bigint").alias("promotores"),
            d.cast("bigint").alias("detratores"),
            F.try_divide(F.lit(100.0) * (p - d), r).cast("double").alias("nps"),
        ]

    def nps_by_group(self) -> DataFrame:
        p = self.prepare()
        s = _stack(p, [("tipo_conta", F.col("tipo_conta")), ("usa_app_mobile", F.col("usa_app_mobile"))])
        return s.groupBy("agrupamento", "grupo").agg(*self._nps_aggs())

    def nps_by_financial_segment(self) -> DataFrame:
        agg = self.labelled().groupBy("segmento_financeiro").agg(*self._nps_aggs())
        return _occurring(agg, "segmento_financeiro", SEGMENTS)

    def satisfaction_categories(self) -> DataFrame:
        s = F.col("satisfacao_geral")
        cat = F.when(s >= 9, "Promotor").when(s >= 7, "Neutro").when(s.isNotNull(), "Detrator")
        return self.prepare().select(CUSTOMER_ID, "satisfacao_geral", cat.alias("nps_categoria"))

    def satisfaction_drivers(self) -> DataFrame:
        p = self.prepare()
        y = F.col("satisfacao_geral")
        aggs = []
        for v in DRIVER_VARIABLES:
            pairs, r = guarded_corr(F.col(v), y)
            aggs += [pairs.alias(f"n_{v}"), r.alias(f"r_{v}")]
        a = p.agg(*aggs)
        rows = a.select(
            F.explode(
                F.array(*[F.struct(F.lit(v).alias("variavel"), F.col(f"n_{v}").cast("bigint").alias("pares"), F.col(f"r_{v}").cast("double").alias("correlacao")) for v in DRIVER_VARIABLES])
            ).alias("s")
        ).select("s.*")
        # Seven rows: a window over them is trivially small.
        w = Window.orderBy(F.abs("correlacao").desc_nulls_last(), F.asc("variavel"))
        return rows.withColumn("ranking", F.row_number().over(w).cast("int"))

    def satisfaction_by_segment(self) -> DataFrame:
        p = self.with_age_band()
        s = _stack(p, [("faixa_etaria", F.col("faixa_etaria")), ("usa_app_mobile", F.col("usa_app_mobile"))])
        sat = F.col("satisfacao_geral")
        return s.groupBy("agrupamento", "grupo").agg(
            F.count(sat).cast("bigint").alias("respondentes"),
            F.avg(sat).cast("double").alias("media"),
            F.stddev_samp(sat).cast("double").alias("desvio_padrao"),
        )

    def loyalty_impact(self) -> DataFrame:
        p = self.prepare()
        fid, sat = F.col("participa_programa_fidelidade"), F.col("satisfacao_geral")
        a = p.agg(
            F.count_if((fid == "Sim") & sat.isNotNull()).cast("bigint").alias("participantes"),
            F.count_if((fid == "Não") & sat.isNotNull()).cast("bigint").alias("nao_participantes"),
            F.avg(F.when(fid == "Sim", sat)).cast("double").alias("media_participantes"),
            F.avg(F.when(fid == "Não", sat)).cast("double").alias("media_nao_participantes"),
        )
        return a.withColumn("diferenca", F.col("media_participantes") - F.col("media_nao_participantes"))

    # ------------------------------------------------------------ digital engagement

    def median_transactions(self):
        if self._median_tx is None:
            self._median_tx = exact_median(self.prepare(), "numero_transacoes_mes")
        return self._median_tx

    def app_adoption(self) -> DataFrame:
        p = self.with_age_band()
        s = _stack(p, [("faixa_etaria", F.col("faixa_etaria")), ("tipo_conta", F.col("tipo_conta"))])
        app = F.col("usa_app_mobile")
        r, u = F.count(app), F.count_if(app == "Sim")
        return s.groupBy("agrupamento", "grupo").agg(
            r.cast("bigint").alias("respondentes"), u.cast("bigint").alias("usuarios"), pct(u, r).alias("taxa_adocao_pct")
        )

    def app_transaction_correlation(self) -> DataFrame:
        p = self.prepare()
        flag = F.when(F.col("usa_app_mobile") == "Sim", 1).when(F.col("usa_app_mobile") == "Não", 0)
        pairs, r = guarded_corr(flag, F.col("numero_transacoes_mes"))
        return p.agg(pairs.cast("bigint").alias("pares"), r.cast("double").alias("correlacao"))

    def transactions_by_app_use(self) -> DataFrame:
        agg = self.prepare().groupBy("usa_app_mobile").agg(
            F.count(F.lit(1)).cast("bigint").alias("clientes"),
            F.avg("numero_transacoes_mes").cast("double").alias("media_transacoes"),
        )
        return _occurring(agg, "usa_app_mobile", YES_NO.values())

    def migration_candidates(self, approx: bool = False) -> DataFrame:
        if approx:
            m = approx_quantiles(self.prepare(), "numero_transacoes_mes", [0.5], 10_000)[0]
        else:
            m = self.median_transactions()
        p = self.prepare()
        if m is None:
            p = p.limit(0)
        else:
            p = p.filter((F.col("usa_app_mobile") == "Não") & (F.col("numero_transacoes_mes") > F.lit(m)))
        return p.select(CUSTOMER_ID, "numero_transacoes_mes", age_band().alias("faixa_etaria"), "tipo_conta")

    def engagement(self, *others: str) -> DataFrame:
        """Each customer's age band, app use and whether they might move to the app, with `others` of the
        prepared columns."""
        m = self.median_transactions()
        p = self.prepare()
        app = F.col("usa_app_mobile")
        usa = F.when(app == "Sim", True).when(app == "Não", False)
        tx = F.col("numero_transacoes_mes")
        above = tx > F.lit(m) if m is not None else F.lit(None).cast("boolean")
        cand = F.when(usa, False).when(~usa & tx.isNotNull(), above)
        return p.select(CUSTOMER_ID, age_band().alias("faixa_etaria"), usa.alias("usa_app"), cand.alias("candidato_migracao"), *others)

    # ------------------------------------------------------------ churn

    def churn_by_segment(self) -> DataFrame:
        p = self.labelled()
        s = _stack(
            p,
            [
                ("faixa_etaria", F.col("faixa_etaria")),
                ("tipo_conta", F.col("tipo_conta")),
                ("segmento_financeiro", F.col("segmento_financeiro")),
            ],
        )
        ch = F.col("churn")
        c, e = F.count(ch), F.count_if(ch == "Sim")
        return s.groupBy("agrupamento", "grupo").agg(
            c.cast("bigint").alias("clientes"), e.cast("bigint").alias("evadidos"), pct(e, c).alias("churn_pct")
        )


# ---------------------------------------------------------------- query entry points


def _ca(spark: SparkSession, data_dir: str) -> CustomerAnalytics:
    return CustomerAnalytics.from_parquet(spark, data_dir)


def customer_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).typed()


def customer_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and validated customers, with a log line for each column that has invalid values."""
    prepared = _ca(spark, data_dir).prepare()
    for r in prepared.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().orderBy("rule").collect():
        log.warning("%s: %d rows break its rule", r["rule"], r["count"])
    return prepared


def customer_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).validation_counts()


def customer_standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).label_spellings()


def customer_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).fill_missing()


def customer_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).duplicate_rows()


def age_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).age_band_profile()


def financial_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).financial_segments()


def financial_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).financial_segments(approx=True)


def account_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).account_type_profile()


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).clustered().select(CUSTOMER_ID, "cluster")


def kmeans_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).cluster_profile()


def publish_results(results: dict[str, DataFrame]) -> None:
    """Publish the tables of an analysis as CSV, each under its name."""
    for name, table in results.items():
        publish_csv(table, published_folder(table.sparkSession), name)
        log.info("published %s", name)


def customer_segmentation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segments. Publishes the profiles of all segments."""
    ca = _ca(spark, data_dir)
    ca.store_prepared()
    segmented = stored(ca.clustered(with_segments=True), "segmented_customers")
    publish_results({
        "age_band_profile": ca.age_band_profile(), "financial_segments": ca.financial_segments(),
        "kmeans_cluster_profile": ca.cluster_profile(segmented), "account_type_profile": ca.account_type_profile(),
    })
    return segmented.select(CUSTOMER_ID, "faixa_etaria", "segmento_financeiro", "cluster")


def customer_satisfaction_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer as promoter, passive or detractor. Publishes what satisfaction depends on."""
    ca = _ca(spark, data_dir)
    publish_results({
        "nps_by_group": ca.nps_by_group(), "satisfaction_drivers": ca.satisfaction_drivers(),
        "satisfaction_by_segment": ca.satisfaction_by_segment(), "loyalty_impact": ca.loyalty_impact(),
    })
    return ca.satisfaction_categories()


def digital_engagement_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's app use. Publishes how it goes with age, account and transactions."""
    ca = _ca(spark, data_dir)
    publish_results({
        "app_adoption": ca.app_adoption(), "app_transaction_correlation": ca.app_transaction_correlation(),
        "transactions_by_app_use": ca.transactions_by_app_use(), "digital_migration_candidates": ca.migration_candidates(),
    })
    return ca.engagement()


def nps_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).nps_by_group()


def nps_by_financial_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).nps_by_financial_segment()


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).satisfaction_drivers()


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).satisfaction_by_segment()


def loyalty_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).loyalty_impact()


def app_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).app_adoption()


def app_transaction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).app_transaction_correlation()


def transactions_by_app_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).transactions_by_app_use()


def digital_migration_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).migration_candidates()


def digital_migration_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).migration_candidates(approx=True)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ca(spark, data_dir).churn_by_segment()
