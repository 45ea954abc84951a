"""Road jobs on hand-built deliveries and their laws on the test tables."""

import datetime as dt
import logging
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabulo.operators import cleaning, enrich
from tabulo.operators.cleaning import drop_duplicate_rows
from tabulo.operators.enrich import geo_date_left_join
from tabulo.operators.sink import csv_records, latest_run, plain_double, publish_csv, read_published
from tabulo.plans.road import RoadPipeline, run_enrichment
from tabulo.sources.deliveries import Deliveries
from tabulo.sources.schemas import ACCIDENT_COLUMNS, SURVEY_COLUMNS

FILES = "file_id long, dataset string, file_name string, encoding string, header_raw binary, delivered_at timestamp"
T0 = dt.datetime(2022, 7, 1, 12, 0, 0)


def accident_row(file_id, **cells):
    return tuple([file_id] + [cells.get(c) for c in ACCIDENT_COLUMNS] + [cells.get("overflow")])


def survey_row(file_id, **cells):
    return tuple([file_id] + [cells.get(c) for c in SURVEY_COLUMNS] + [cells.get("overflow")])


def golden(spark):
    bom = "﻿"
    files = [
        (1, "acidentes", "a.csv", "ISO-8859-1", "id;data_inversa;uf;municipio;latitude;longitude;".encode("latin-1"), T0),
        (2, "acidentes", "b.csv", "ISO-8859-1", "uf;id;data_inversa;municipio;latitude;longitude".encode("latin-1"), T0),
        (3, "levantamentos", "s1.csv", "UTF-8-BOM", (bom + "UF;Extensão (km);Data;Latitude;Longitude;ICM").encode("utf-8"), T0),
        (4, "levantamentos", "s2.csv", "UTF-8-BOM", (bom + "UF;Extensão (km);Data;Latitude;Longitude;ICM").encode("utf-8"), T0),
    ]
    sp = dict(id="1", data_inversa="03/06/2022", uf="SP", municipio="SÃO PAULO", latitude="-23,550521", longitude="-46,633308")
    mg = dict(id="2", data_inversa="04/06/2022", uf="MG", municipio="BETIM", latitude="-19,96778", longitude="-44,19833")
    acc = [
        accident_row(1, **sp), accident_row(1, **sp), accident_row(1), accident_row(1, **mg),
        accident_row(1, id="3", data_inversa="31/02/2022", uf="RJ", municipio="NA", latitude=None, longitude=None),
        accident_row(2, **mg),
        accident_row(2, id="4", data_inversa="05/06/2022", uf="BA", municipio="SALVADOR", latitude="-12,97111", longitude="-38,51083"),
    ]
    s_sp = dict(uf="SP", extensao_km="1", data="03/06/2022", latitude="-23,55052", longitude="-46,63331", icm="25")
    sur = [
        survey_row(3, **s_sp), survey_row(3, uf="RJ", extensao_km="1", icm="70"),
        survey_row(3, uf="MG", extensao_km="1", data="05/06/2022", latitude="-19,96778", longitude="-44,19833", icm="40"),
        survey_row(4, **s_sp),
    ]
    acc_schema = "file_id long, " + ", ".join(f"{c} string" for c in ACCIDENT_COLUMNS) + ", overflow string"
    sur_schema = "file_id long, " + ", ".join(f"{c} string" for c in SURVEY_COLUMNS) + ", overflow string"
    return Deliveries(
        spark.createDataFrame(files, FILES), spark.createDataFrame(acc, acc_schema), spark.createDataFrame(sur, sur_schema)
    )


def test_golden_run(spark):
    pipe = RoadPipeline(golden(spark))
    audit = {r["dataset"]: r.asDict() for r in pipe.cleaning_audit().collect()}
    assert audit["acidentes"] == dict(dataset="acidentes", rows_in=7, blank_removed=1, duplicates_removed=2, rows_out=4)
    assert audit["levantamentos"]["rows_out"] == 4
    rows = sorted(
        (r["id"], r["municipio"], r["latitude"], r["longitude"], r["uf_dnit"], r["data"], r["icm"], r["arquivo_origem"], r["extensao_km"])
        for r in pipe.enrich().collect()
    )
    d = dt.date(2022, 6, 3)
    assert rows == [
        (1, "SÃO PAULO", -23.55052, -46.63331, "SP", d, "25", "s1.csv", "1"),
        (1, "SÃO PAULO", -23.55052, -46.63331, "SP", d, "25", "s2.csv", "1"),
        (2, "BETIM", -19.96778, -44.19833, None, None, None, None, None),
        (3, None, None, None, "RJ", None, "70", "s1.csv", "1"),
        (4, "SALVADOR", -12.97111, -38.51083, None, None, None, None, None),
    ]
    m = pipe.join_match_rate().first()
    assert (m["left_rows"], m["output_rows"], m["matched_rows"]) == (4, 5, 2)
    assert (m["match_rate_pct"], m["left_coverage_pct"]) == (40.0, 50.0)
    assert pipe.enrich(match_nulls=False).count() == 4 + 1
    assert sorted(r["id"] for r in pipe.unmatched_accidents().collect()) == [2, 4]


def test_missing_join_key_names_side_and_column(spark):
    pipe = RoadPipeline(golden(spark))
    with pytest.raises(KeyError, match="surveys side: data"):
        geo_date_left_join(pipe.prepare_accidents(), pipe.prepare_surveys().drop("data"))


def test_rejected_and_replaced_files(spark):
    d = golden(spark)
    later = T0 + dt.timedelta(days=1)
    extra = spark.createDataFrame(
        [(5, "acidentes", "b.csv", "UTF-8", "id;data_inversa".encode(), later),
         (6, "levantamentos", "s2.csv", "UTF-8", "uf".encode(), later)], FILES
    )
    bad_line = spark.createDataFrame([accident_row(5, id="9", overflow="x;y")], d.accident_rows.schema)
    d2 = Deliveries(d.source_files.unionByName(extra), d.accident_rows.unionByName(bad_line), d.survey_rows)
    cat = {r["file_name"]: r for r in d2.catalog().collect()}
    assert cat["b.csv"]["file_id"] == 5 and not cat["b.csv"]["kept"]
    assert cat["s2.csv"]["file_id"] == 6 and cat["s2.csv"]["lines"] == 0 and cat["s2.csv"]["kept"]
    ids = sorted(r["id"] for r in RoadPipeline(d2).prepare_accidents().collect())
    assert ids == [1, 2, 3]


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    base = Deliveries.from_parquet(spark, sf_small)
    shuffled = Deliveries(
        base.source_files.repartition(3).orderBy(F.rand(1)),
        base.accident_rows.repartition(11),
        base.survey_rows.repartition(5),
    )
    a = RoadPipeline(base).enrich()
    b = RoadPipeline(shuffled).enrich()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() >= RoadPipeline(base).prepare_accidents().count()


def test_flagship_plan_has_no_python_rows_or_nested_loops(spark, sf_small):
    plan = RoadPipeline.from_parquet(spark, sf_small).enrich()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "value,text",
    [(1e-5, "0.00001"), (-0.000123, "-0.000123"), (12345678.5, "12345678.5"), (1e7, "10000000.0"),
     (-23.55052, "-23.55052"), (0.0, "0.0"), (1.5e300, "15" + "0" * 299 + ".0")],
)
def test_plain_double(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_double(F.col("x"))).first()[0] == text


def test_csv_publish_round_trip_and_lines(spark):
    # Made-up rows for the test: padding, separators, quotes, line breaks, nulls and tiny doubles.
    rows = [(" a ", 'x"y;z', None, 1e-5, dt.date(2022, 6, 3)), ("b", "", "c\nd", -23.55052, None), ("#", "e\rf", "'", 1.0, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double, e date")
    folder = tempfile.mkdtemp(prefix="tabulo-test-")
    publish_csv(df.unionByName(df), folder, "t")
    publish_csv(df.coalesce(1), folder, "t")
    lines = [r["line"] for r in csv_records(read_published(spark, folder, "t", "a string, b string, c string, d string, e string")).collect()]
    assert sorted(lines) == sorted([' a ;"x""y;z";;0.00001;2022-06-03', 'b;;"c\nd";-23.55052;', "#;\"e\rf\";';1.0;"])
    written = "".join(p.read_bytes().decode() for p in Path(latest_run(spark, folder, "t").removeprefix("file:")).glob("part-*"))
    assert written == "a;b;c;d;e\n" + "".join(f"{line}\n" for line in lines)
    back = read_published(spark, folder, "t", df.schema).collect()
    want = [rows[0], ("b", None, "c\nd", -23.55052, None), rows[2]]
    assert sorted(map(tuple, back), key=str) == sorted(want, key=str)
    with pytest.raises(FileNotFoundError):
        latest_run(spark, folder, "other")


def test_whole_job_publishes_and_reports(spark, tmp_path, caplog):
    d = golden(spark)
    late = T0 + dt.timedelta(days=1)
    rejected = spark.createDataFrame([(5, "acidentes", "long.csv", "UTF-8", b"id", late)], FILES)
    long_line = spark.createDataFrame([accident_row(5, id="9", overflow="")], d.accident_rows.schema)
    whole = Deliveries(d.source_files.unionByName(rejected), d.accident_rows.unionByName(long_line), d.survey_rows)
    with caplog.at_level(logging.INFO):
        published = run_enrichment(whole, str(tmp_path))
    assert sorted(map(str, published.collect())) == sorted(map(str, RoadPipeline(d).enrich().collect()))
    for line in (
        "read a.csv (acidentes): 5 lines", "skipped long.csv (acidentes): 1 of 1 lines too long", "file 1 (acidentes) lacks columns: dia_semana, ",
        "acidentes: 7 rows in, 1 blank removed, 2 repeated removed, 4 left", "levantamentos: 4 rows in, 0 blank removed, 0 repeated removed, 4 left",
        "5 output rows, match rate 40.0%",
    ):
        assert line in caplog.text
    # A smaller table replaces the first one.
    few = Deliveries(d.source_files.filter("file_id in (2, 3)"), d.accident_rows, d.survey_rows)
    assert {r["id"] for r in run_enrichment(few, str(tmp_path)).collect()} == {2, 4}


def test_hot_null_key_group_is_split_across_tasks(spark):
    """A third of the accident rows share one (null) key: adaptive execution must split it."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = F.col("id") % 3 == 0
        left = spark.range(300_000).select(
            "id",
            F.when(~hot, (F.col("id") % 5000).cast("double")).alias("latitude"),
            F.when(~hot, F.lit(1.0)).alias("longitude"),
            F.when(~hot, F.lit("2022-01-01").cast("date")).alias("data_inversa"),
            F.repeat(F.lit("x"), 50).alias("payload"),
        )
        cold = F.col("id") % 1000 != 0
        right = spark.range(10_000).select(
            F.when(cold, (F.col("id") % 5000).cast("double")).alias("latitude"),
            F.when(cold, F.lit(1.0)).alias("longitude"),
            F.when(cold, F.lit("2022-01-01").cast("date")).alias("data"),
            F.col("id").alias("icm"),
        )
        out = geo_date_left_join(left, right)
        # 100,000 hot rows x 10 null-key surveys; of the other 200,000 rows, the 200 at
        # latitudes whose surveys were nulled match nothing, the rest match 2 surveys each
        assert out.rdd.count() == 100_000 * 10 + (200_000 - 200) * 2 + 200
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_null_key_group_of_surveys_is_split(spark, monkeypatch):
    """Most surveys lack a key: no task may hold all of them, and every pair still appears once."""
    monkeypatch.setattr(enrich, "SPLIT_ROWS", 500)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        place = F.when(F.col("id") % 10 == 0, (F.col("id") % 70).cast("double"))
        day = F.lit("2022-01-01").cast("date")
        left = spark.range(60).select("id", place.alias("latitude"), F.lit(1.0).alias("longitude"), day.alias("data_inversa"))
        right = spark.range(5000).select(place.alias("latitude"), F.lit(1.0).alias("longitude"), day.alias("data"), F.col("id").alias("icm"))
        pairs = geo_date_left_join(left, right).withColumn("task", F.spark_partition_id())
        hot = pairs.filter("latitude is null")
        assert hot.count() == hot.select("id", "icm").distinct().count() == 54 * 4500
        assert hot.groupBy("task").agg(F.count_distinct("icm").alias("n")).agg(F.max("n")).first()[0] < 4500 / 2
        plain = left.join(right, left.latitude == right.latitude)
        assert pairs.filter("latitude is not null").count() == plain.count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_sql_nulls_leave_no_hot_task(spark):
    """Null keys match nothing, however many rows either side has of them."""
    left = spark.createDataFrame([(i, None if i % 2 else 1.0, 2.0, "d") for i in range(400)], "id int, latitude double, longitude double, data_inversa string")
    right = spark.createDataFrame([(None, 2.0, "d", "x"), (None, 2.0, "d", "x"), (1.0, 2.0, "d", "y")], "latitude double, longitude double, data string, km string")
    joined = geo_date_left_join(left, right.hint("merge"), match_nulls=False)
    assert joined.groupBy("km").count().orderBy("km").collect() == [(None, 200), ("y", 200)]
    spread = joined.filter("km is null").groupBy(F.spark_partition_id().alias("task")).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert spread.count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_are_dealt_out_before_equal_ones_are_looked_for(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (1, "a"), (None, None), (None, None)], "id long, t string")
    distinct = drop_duplicate_rows(rows, near=["id"])
    assert Counter(map(tuple, distinct.collect())) == Counter([(1, "a"), (1, None), (None, None)])
    plan = distinct._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")


def test_more_rows_are_dealt_over_more_tasks(spark, monkeypatch):
    """However few tasks Spark would take; the join goes on in them."""
    assert cleaning.tasks_for(spark, 100) is None
    whole = Counter(map(tuple, RoadPipeline(golden(spark)).enrich(False).collect()))
    monkeypatch.setattr(cleaning, "TASK_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pipe = RoadPipeline(golden(spark))
        assert pipe.accident_distinct().rdd.getNumPartitions() == 11
        enriched = pipe.enrich(False)
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(__" in line]
        assert len(dealt) == 2 and all(", 11), REPARTITION_BY_NUM" in line for line in dealt)
        assert Counter(map(tuple, enriched.collect())) == whole
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_tasks_read_little(spark):
    """Delivered rows take far more memory than in their files."""
    golden(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


@pytest.mark.parametrize("match_nulls", [True, False])
def test_enriching_shuffles_rows_once(spark, monkeypatch, match_nulls):
    """Repeated rows are removed where partners meet, also when keys are split or incomplete."""
    monkeypatch.setattr(enrich, "SPLIT_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pipe = RoadPipeline(golden(spark))
        enriched = pipe.enrich(match_nulls)
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(__" in line and "__key" not in line]
        assert len(dealt) == 2 and all("REPARTITION_BY_COL" in line for line in dealt)
        apart = geo_date_left_join(pipe.prepare_accidents(), pipe.prepare_surveys(), match_nulls=match_nulls)
        assert enriched.columns == apart.columns
        assert Counter(map(tuple, enriched.collect())) == Counter(map(tuple, apart.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_whole_rows_are_compared_where_few_columns_are_kept(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "ab", "c"), (1, "a", "bc"), (1, "a", "bc"), (1, "-", None), (1, None, None), (1, None, None)]
    df = spark.createDataFrame(rows, "id long, s string, t string")
    kept = drop_duplicate_rows(df, near=["id"], keep=["id"])
    assert kept.columns == ["id"] and kept.count() == len(set(rows))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "keys=[id" in plan and "s#" not in plan[plan.index("keys=[id"):].split("]")[0]


def test_published_text_is_compressed(spark):
    folder = tempfile.mkdtemp(prefix="published-")
    run = publish_csv(spark.range(20_000).select(F.lit("Rodovia com pavimento regular").alias("a")), folder, "t", compression="gzip")
    assert sum(p.stat().st_size for p in Path(run).glob("part-*")) < 20_000
    assert read_published(spark, folder, "t", "a string").distinct().count() == 1
