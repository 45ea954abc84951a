"""Reports over the accident folder alone: how its rows changed over time, where accidents happen and under
which circumstances they are deadly.

An accident is an ``id``; it has one row for each person, vehicle or cause."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.functions.names import place_name, repair_garbled
from tabulo.operators.cleaning import drop_blank_rows, gather_equal_rows
from tabulo.operators.sink import stored
from tabulo.plans.road import RoadPipeline
from tabulo.sources.deliveries import Deliveries
from tabulo.sources.schemas import ACCIDENT_COLUMNS, ACCIDENT_NEAR, ACCIDENTS

log = logging.getLogger(__name__)

CIRCUMSTANCES = ("causa_acidente", "tipo_acidente", "fase_dia", "condicao_metereologica", "tipo_pista", "tracado_via")


def joined_spans(spans: Column) -> Column:
    """An array of (``start``, ``end``) with those that overlap or touch made one; a null end is open."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        apart = (F.size(done) == 0) | F.coalesce(last["end"] < span["start"], F.lit(False))
        end = F.when(last["end"].isNotNull() & span["end"].isNotNull(), F.greatest(last["end"], span["end"]))
        longer = F.struct(last["start"].alias("start"), end.alias("end"))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def row_history(deliveries: Deliveries) -> DataFrame:
    """Every accident row with the time from ``valido_de`` to ``valido_ate`` in which a file in force held it;
    a row that went and came back has several.

    A delivery is in force until the next one of its file name, even if that one can't be read. Each row
    gathers the spans of its files, as many as there are deliveries at most."""
    following = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    files = deliveries.source_files.filter(F.col("dataset") == ACCIDENTS)
    files = files.select("file_id", F.col("delivered_at").alias("start"), F.lead("delivered_at").over(following).alias("end"))
    files = files.filter("end is null or end > start")
    every = RoadPipeline(replace(deliveries, latest_only=False, keep_file_id=True))
    rows = drop_blank_rows(every.accident_typed(), ACCIDENT_COLUMNS).join(deliveries.small(files), "file_id")
    held = gather_equal_rows(rows, ACCIDENT_NEAR, deliveries.tasks).groupBy(*ACCIDENT_COLUMNS).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = held.select(*ACCIDENT_COLUMNS, F.explode(joined_spans(F.col("spans"))).alias("span"))
    return spans.select(*ACCIDENT_COLUMNS, F.col("span.start").alias("valido_de"), F.col("span.end").alias("valido_ate"))


def municipality_counts(accidents: DataFrame) -> DataFrame:
    """Accidents and deaths per ``uf`` and ``municipio``, whose spellings are brought together, and how many
    rows had a garbled name (``repaired``). Names are looked at once per accident and spelling."""
    rows = accidents.dropna(subset=["id", "uf", "municipio"]).groupBy("uf", "municipio", "id").agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("mortos"), F.lit(0)).alias("mortos"), F.max(F.col("mortos") > 0).alias("fatal")
    )
    rows = rows.withColumn("fixed", repair_garbled("municipio"))
    rows = rows.select(
        F.upper(F.regexp_replace("uf", r"^\s+|\s+$", "")).alias("uf"), place_name("fixed").alias("name"), F.col("municipio").alias("spelling"),
        "id", "mortos", "fatal", F.when(F.col("fixed") != F.col("municipio"), F.col("rows")).otherwise(0).alias("repaired"),
    )
    return rows.filter("uf != '' and name != ''").groupBy("uf", F.col("name").alias("municipio")).agg(
        F.count_distinct("id").alias("acidentes"), F.count_distinct(F.when(F.col("fatal"), F.col("id"))).alias("acidentes_fatais"),
        F.sum("mortos").alias("mortos"), F.count_distinct("spelling").alias("grafias"), F.sum("repaired").alias("repaired"),
    )


def subsets(df: DataFrame, items: str, largest: int) -> DataFrame:
    """`df` with one row for each set of one to `largest` elements of its array column `items`, in its order. They
    are in the columns ``item_1``, ``item_2`` and so on, null beyond the set's size."""
    places = F.sequence(F.lit(1), F.size(items))
    sets = df.filter(F.size(items) > 0).withColumn("_places", places).withColumn("_place_1", F.explode("_places"))
    for k in range(2, largest + 1):
        # The set ends here or goes on with any later element; one that has ended stays as it is.
        later = F.slice("_places", F.col(f"_place_{k - 1}") + 1, F.size("_places"))
        sets = sets.withColumn(f"_place_{k}", F.explode_outer(F.concat(F.array(F.lit(None).cast("int")), later)))
    found = [F.get(F.col(items), F.col(f"_place_{k}") - 1).alias(f"item_{k}") for k in range(1, largest + 1)]
    return sets.select(*df.columns, *found)


def fatal_patterns(accidents: DataFrame, least_pct: int = 1, largest: int = 3) -> DataFrame:
    """Sets of up to `largest` circumstances that `least_pct` % of all accidents have together, with how often
    these are fatal and how that compares with all accidents (``lift``).

    Only circumstances that are frequent alone can be part of a set. There are few, whatever the number of
    accidents, so accidents are counted by the frequent ones that they have before sets are formed."""
    named = [F.concat(F.lit(f"{c}="), c).alias(c) for c in CIRCUMSTANCES]
    rows = accidents.filter("id is not null").select("id", *named, F.coalesce(F.col("mortos") > 0, F.lit(False)).alias("fatal"))
    rows = stored(rows.groupBy("id", *CIRCUMSTANCES).agg(F.max("fatal").alias("fatal")), "accident_circumstances")
    every = rows.groupBy("id").agg(F.max("fatal").alias("fatal")).agg(F.count("*").alias("n"), F.count_if("fatal").alias("fatal")).first()

    def frequent(count: str) -> Column:
        return F.col(count) * 100 >= every["n"] * least_pct

    items = rows.select("id", F.explode(F.array(*CIRCUMSTANCES)).alias("item")).dropna().distinct()
    known = sorted(r["item"] for r in items.groupBy("item").agg(F.count("*").alias("n")).filter(frequent("n")).collect())
    has = [F.collect_set(F.when(F.col(c).isin([k for k in known if k.startswith(f"{c}=")]), F.col(c))) for c in CIRCUMSTANCES]
    alike = rows.groupBy("id").agg(F.array_sort(F.concat(*has)).alias("items"), F.max("fatal").alias("fatal"))
    alike = alike.groupBy("items").agg(F.count("*").alias("n"), F.count_if("fatal").alias("fatal"))
    # Few bytes, but each row gives hundreds of sets: without a number of tasks, Spark would put them into one or two.
    alike = alike.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Circumstances are numbered in their order, as numbers are quicker to count by than texts.
    names = F.array(*[F.lit(k) for k in known]).cast("array<string>")
    alike = alike.select(F.transform("items", lambda i: F.array_position(names, i).cast("int")).alias("items"), "n", "fatal")
    found = [f"item_{k}" for k in range(1, largest + 1)]
    sets = subsets(alike, "items", largest).groupBy(*found).agg(F.sum("n").alias("acidentes"), F.sum("fatal").alias("fatais")).filter(frequent("acidentes"))
    circumstances = F.transform(F.array_compact(F.array(*found)), lambda i: F.element_at(names, i))
    sets = sets.select(circumstances.alias("circunstancias"), "acidentes", "fatais")
    usual = F.lit(100.0 * every["fatal"] / every["n"] if every["fatal"] else None).cast("double")
    return sets.withColumn("fatal_pct", F.lit(100.0) * F.col("fatais") / F.col("acidentes")).withColumn("lift", F.col("fatal_pct") / usual)


def accident_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_history(Deliveries.from_parquet(spark, data_dir))


def fatal_circumstance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatal_patterns(RoadPipeline.from_parquet(spark, data_dir).prepare_accidents())


def accidents_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per municipality; logs how many rows had a garbled name repaired."""
    counts = stored(municipality_counts(RoadPipeline.from_parquet(spark, data_dir).prepare_accidents()), "municipalities")
    log.info("%d accident rows had a garbled municipality name repaired", counts.agg(F.sum("repaired")).first()[0] or 0)
    return counts.drop("repaired")
