"""Road-safety ETL: accident deliveries enriched with the road survey at their place and day.

The flow, per side, is one chain of DataFrame transformations::

    current readable files -> bind cells by header name -> null tokens (-> integer typing)
      -> drop blank rows -> drop repeated rows -> parse date and coordinate keys

and then one left join on (latitude, longitude, date). Each side costs one shuffle, for the
de-duplication and the join together; audits reuse the same plans and pre-aggregate the
right side by key instead of materialising the fan-out whenever only counts are needed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import coordinate, dayfirst_date, decimal_comma_number, null_if_token, strict_bigint
from tabulo.operators.cleaning import (
    apply_null_tokens,
    drop_blank_rows,
    drop_duplicate_rows,
    gather_equal_rows,
    join_key_values,
    parse_join_keys,
)
from tabulo.operators.enrich import Meeting, geo_date_left_join
from tabulo.operators.joins import label_table
from tabulo.operators.sink import csv_records, publish_csv, published_folder, read_published
from tabulo.sources.deliveries import Deliveries
from tabulo.sources.schemas import (
    ACCIDENT_COLUMNS,
    ACCIDENT_INTEGER_COLUMNS,
    ACCIDENT_KEYS,
    ACCIDENT_NEAR,
    ACCIDENTS,
    DATASETS,
    LINEAGE,
    SURVEY_COLUMNS,
    SURVEY_KEYS,
    SURVEY_SCHEMA,
    SURVEYS,
)

log = logging.getLogger(__name__)


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


class RoadPipeline:
    """All road jobs over one set of delivery tables. Every method returns a lazy plan.

    With `watch`, rows are counted as they pass the cleaning steps: ``watched`` has the counts by dataset
    and step (read, filled, distinct) once a plan has run."""

    def __init__(self, deliveries: Deliveries, watch: bool = False):
        self.d = deliveries
        self.watch = watch
        self.watched: dict[tuple[str, str], Observation] = {}

    def _watched(self, df: DataFrame, dataset: str, step: str, counted: str = "true") -> DataFrame:
        if not self.watch:
            return df
        self.watched[dataset, step] = Observation(f"{dataset}_{step}")
        return df.observe(self.watched[dataset, step], F.count_if(F.expr(counted)).alias("rows"))

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "RoadPipeline":
        return cls(Deliveries.from_parquet(spark, data_dir))

    # ------------------------------------------------------------ accidents

    def accident_scan(self) -> DataFrame:
        """Raw text of every line of the current readable accident files, by header name."""
        return self.d.scan(ACCIDENTS)

    def accident_typed(self) -> DataFrame:
        """Null tokens applied to the 32 columns; the ten count and id columns as bigint."""
        scan = self.accident_scan()
        cols = [F.col(c) for c in ("file_id",) if c in scan.columns] + [F.col(LINEAGE)]
        for c in ACCIDENT_COLUMNS:
            v = null_if_token(c)
            cols.append((strict_bigint(v) if c in ACCIDENT_INTEGER_COLUMNS else v).alias(c))
        return scan.select(*cols)

    def accident_nonblank(self) -> DataFrame:
        """The 32 accident columns without rows that are null in all of them.

        Text columns are tested first: the test short-circuits on the first filled one,
        and the integer columns need a parse to tell.
        """
        text_first = [c for c in ACCIDENT_COLUMNS if c not in ACCIDENT_INTEGER_COLUMNS] + list(ACCIDENT_INTEGER_COLUMNS)
        typed = self._watched(self.accident_typed().select(*ACCIDENT_COLUMNS), ACCIDENTS, "read")
        return self._watched(drop_blank_rows(typed, text_first), ACCIDENTS, "filled")

    def accident_distinct(self, keep: Sequence[str] | None = None, meeting: Meeting | None = None) -> DataFrame:
        """One row per distinct accident row, compared before key parsing, across files.

        `keep` names the columns needed, if not all are. With `meeting`, rows are marked and dealt for a join
        with surveys."""
        rows = self.accident_nonblank()
        if meeting is None:
            return self._watched(drop_duplicate_rows(rows, near=ACCIDENT_NEAR, keep=keep, tasks=self.d.tasks), ACCIDENTS, "distinct")
        marked = meeting.left(rows, join_key_values("data_inversa"))
        kept = None if keep is None else [*keep, *Meeting.MARKS]
        return self._watched(drop_duplicate_rows(marked, near=[Meeting.PLACE], keep=kept, tasks=self.d.tasks), ACCIDENTS, "distinct", Meeting.LEFT_ONCE)

    def prepare_accidents(self, keep: Sequence[str] | None = None, meeting: Meeting | None = None) -> DataFrame:
        """Clean, typed, join-ready accidents: date and coordinates parsed.

        `keep` names the columns needed besides the join keys, if not all are: whole rows are compared, but only
        these are shuffled."""
        return parse_join_keys(self.accident_distinct(None if keep is None else [*keep, *ACCIDENT_KEYS], meeting), "data_inversa")

    # ------------------------------------------------------------ surveys

    def survey_scan(self) -> DataFrame:
        """Raw text of every line of the current readable survey files, tagged with the file name."""
        return self.d.scan(SURVEYS)

    def survey_nonblank(self) -> DataFrame:
        """Null tokens applied; rows null in all 13 survey columns removed."""
        typed = self._watched(apply_null_tokens(self.survey_scan(), SURVEY_COLUMNS), SURVEYS, "read")
        return self._watched(drop_blank_rows(typed, SURVEY_COLUMNS), SURVEYS, "filled")

    def survey_distinct(self, meeting: Meeting | None = None) -> DataFrame:
        """One row per distinct survey line per file name: copies under other names survive.

        With `meeting`, rows are marked and dealt for a join with accidents."""
        rows = self.survey_nonblank().select(*SURVEY_SCHEMA)
        if meeting is None:
            return self._watched(drop_duplicate_rows(rows, tasks=self.d.tasks), SURVEYS, "distinct")
        marked = meeting.right(rows, join_key_values("data"))
        return self._watched(drop_duplicate_rows(marked, near=[Meeting.PLACE], tasks=self.d.tasks), SURVEYS, "distinct", Meeting.RIGHT_ONCE)

    def prepare_surveys(self, meeting: Meeting | None = None) -> DataFrame:
        """Clean, join-ready surveys with the source file name, in target column order."""
        return parse_join_keys(self.survey_distinct(meeting), "data")

    # ------------------------------------------------------------ enrichment

    def enrich(self, match_nulls: bool = True) -> DataFrame:
        """Each accident row left-joined to every survey row at its place on its day.

        Rows are shuffled once, for the removal of repeated ones and the join."""
        meeting = Meeting(self.survey_keys() if match_nulls else None, match_nulls)
        left, right = self.prepare_accidents(meeting=meeting), self.prepare_surveys(meeting)
        return geo_date_left_join(left, right, ACCIDENT_KEYS, SURVEY_KEYS, meeting=meeting)

    def survey_keys(self) -> DataFrame:
        """The join keys of all survey lines, repeated ones too, without shuffling whole lines."""
        plain = RoadPipeline(self.d)
        return parse_join_keys(plain.survey_nonblank().select(*SURVEY_KEYS), "data")

    def survey_key_counts(self) -> DataFrame:
        """Per survey join key: ``n`` rows and ``n_dated`` rows with a non-null date.

        Partial aggregation shrinks the right side before the shuffle; joining left rows to
        these counts sizes the enrichment without producing its fan-out.
        """
        return self.prepare_surveys().groupBy(*SURVEY_KEYS).agg(
            F.count(F.lit(1)).alias("n"), F.count("data").alias("n_dated")
        )

    def accidents_with_match_counts(self, accidents: DataFrame | None = None) -> DataFrame:
        """Left rows, by default the join keys of all accident rows, with ``n`` (matching survey rows, null keys
        matching) and ``n_dated``."""
        left = self.prepare_accidents(keep=[]) if accidents is None else accidents
        counts = self.survey_key_counts()
        cond = (
            (left["latitude"].eqNullSafe(counts["latitude"]))
            & (left["longitude"].eqNullSafe(counts["longitude"]))
            & (left["data_inversa"].eqNullSafe(counts["data"]))
        )
        joined = left.join(counts, cond, "left")
        return joined.select(
            *[left[c] for c in left.columns],
            F.coalesce(counts["n"], F.lit(0)).alias("n"),
            F.coalesce(counts["n_dated"], F.lit(0)).alias("n_dated"),
        )

    def unmatched_accidents(self, keep: Sequence[str] | None = None) -> DataFrame:
        """Prepared accident rows that no survey row matches (null keys matching null).

        Each key of the surveys is looked for once, so whole survey rows aren't shuffled. `keep` is that of
        ``prepare_accidents``."""
        meeting = Meeting()
        left = self.prepare_accidents(keep, meeting)
        columns = [c for c in left.columns if c not in Meeting.MARKS]
        right = meeting.right(self.survey_keys(), [F.col(c) for c in SURVEY_KEYS])
        return left.join(right.select(Meeting.PLACE).distinct(), Meeting.PLACE, "left_anti").select(*columns)

    # ------------------------------------------------------------ audits

    def join_match_rate(self) -> DataFrame:
        """left_rows, output_rows, matched_rows, match_rate_pct and left_coverage_pct."""
        m = self.accidents_with_match_counts()
        agg = m.agg(
            F.count(F.lit(1)).alias("left_rows"),
            F.sum(F.greatest("n", F.lit(1))).alias("output_rows"),
            F.sum("n_dated").alias("matched_rows"),
            F.count_if(F.col("n") > 0).alias("covered"),
        )
        return agg.select(
            F.col("left_rows").cast("bigint"),
            F.coalesce("output_rows", F.lit(0)).cast("bigint").alias("output_rows"),
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
            (F.lit(100.0) * F.try_divide("matched_rows", "output_rows")).cast("double").alias("match_rate_pct"),
            (F.lit(100.0) * F.try_divide("covered", "left_rows")).cast("double").alias("left_coverage_pct"),
        )

    def null_key_fanout(self) -> DataFrame:
        """The cross product that null join keys create: left rows, output rows, extras."""
        left = self.prepare_accidents(keep=[]).filter(
            F.col("latitude").isNull() | F.col("longitude").isNull() | F.col("data_inversa").isNull()
        )
        m = self.accidents_with_match_counts(left)
        agg = m.agg(
            F.count(F.lit(1)).alias("left_null_key_rows"),
            F.coalesce(F.sum(F.greatest("n", F.lit(1))), F.lit(0)).alias("output_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("null_key_matches"),
        )
        return agg.select(
            F.col("left_null_key_rows").cast("bigint"),
            F.col("output_rows").cast("bigint"),
            F.col("null_key_matches").cast("bigint"),
            (F.col("output_rows") - F.col("left_null_key_rows")).cast("bigint").alias("extra_rows"),
        )

    def preview_rows(self, n: int = 5) -> DataFrame:
        """The first `n` enriched rows of (id, data_inversa, latitude, longitude), nulls first.

        The top left rows are taken first (a per-task top-n, then a merge), and only those
        are joined and expanded by their match counts.
        """
        cols = ["id", "data_inversa", "latitude", "longitude"]
        order = [F.col(c).asc_nulls_first() for c in cols]
        top = self.prepare_accidents(keep=cols).select(*cols).orderBy(*order).limit(n)
        m = self.accidents_with_match_counts(top).select(*cols, F.greatest("n", F.lit(1)).alias("copies"))
        expanded = m.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(n)))))
        return expanded.select(*cols).orderBy(*order).limit(n)

    def ingest_audit(self) -> DataFrame:
        """Per dataset: files found, read and failed, and data lines of the files read."""
        cat = self.d.catalog()
        per = cat.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("files_found"),
            F.count_if("kept").alias("files_read"),
            F.count_if(~F.col("kept")).alias("files_failed"),
            F.sum(F.when(F.col("kept"), F.col("lines")).otherwise(0)).alias("rows_read"),
        )
        spark = cat.sparkSession
        names = label_table(spark, "dataset", DATASETS)
        out = names.join(per, "dataset", "left")
        return out.select(
            "dataset",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files_found", "files_read", "files_failed", "rows_read")],
        )

    def cleaning_audit(self) -> DataFrame:
        """Per dataset: rows in, blank rows removed, repeated rows removed and rows left.

        Equal rows are counted together first, so that each dataset is read once for all
        four numbers.
        """
        surveys = apply_null_tokens(self.survey_scan(), SURVEY_COLUMNS)
        parts = []
        for ds, typed, cols, row, near in (
            (ACCIDENTS, self.accident_typed(), ACCIDENT_COLUMNS, ACCIDENT_COLUMNS, ACCIDENT_NEAR),
            (SURVEYS, surveys, SURVEY_COLUMNS, SURVEY_SCHEMA, SURVEY_SCHEMA),
        ):
            distinct = gather_equal_rows(typed, near, self.d.tasks).groupBy(*row).agg(F.count(F.lit(1)).alias("copies"))
            blank = F.coalesce(*[F.col(c).cast("string") for c in cols]).isNull()
            parts.append(
                distinct.select("copies", blank.alias("blank")).agg(
                    F.lit(ds).alias("dataset"),
                    F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_in"),
                    F.coalesce(F.sum(F.when(F.col("blank"), F.col("copies"))), F.lit(0)).alias("blank_removed"),
                    F.count_if(~F.col("blank")).alias("rows_out"),
                )
            )
        removed = F.col("rows_in") - F.col("blank_removed") - F.col("rows_out")
        return parts[0].unionByName(parts[1]).select(
            "dataset", "rows_in", "blank_removed", removed.alias("duplicates_removed"), "rows_out"
        )

    def key_parse_quarantine(self) -> DataFrame:
        """Key text that is present but does not parse, with how many clean rows carry it.

        Equal rows share their keys, so only rows with a bad one are looked through for repeats."""
        parts = []
        for ds, df, date_col in (
            (ACCIDENTS, self.accident_nonblank(), "data_inversa"),
            (SURVEYS, self.survey_nonblank().select(*SURVEY_SCHEMA), "data"),
        ):
            keys = ((date_col, dayfirst_date), ("latitude", coordinate), ("longitude", coordinate))
            bad = F.lit(False)
            for c, parse in keys:
                bad = bad | (F.col(c).isNotNull() & parse(c).isNull())
            failed = F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.when(parse(c).isNull(), F.col(c)).alias("raw"))
                    for c, parse in keys
                ]
            )
            rows = drop_duplicate_rows(df.filter(bad))
            parts.append(rows.select(F.lit(ds).alias("dataset"), F.inline(failed)).filter("raw is not null"))
        return parts[0].unionByName(parts[1]).groupBy("dataset", "column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))

    # ------------------------------------------------------------ arrival analysis

    def late_survey_matches(self) -> DataFrame:
        """Per survey file: matched rows, rows where the survey arrived after the accident,
        and the largest delay in whole days.

        Both sides are counted by key and arrival before the join, and the counts multiplied,
        so rows that share a key are never paired one by one.
        """
        cat = self.d.catalog(ACCIDENTS).filter("kept").select("file_name", "delivered_at")
        typed = self.accident_typed().join(self.d.small(cat.withColumnRenamed("file_name", LINEAGE)), LINEAGE)
        typed = drop_blank_rows(typed, ACCIDENT_COLUMNS)
        first_seen = gather_equal_rows(typed, ACCIDENT_NEAR, self.d.tasks).groupBy(*ACCIDENT_COLUMNS).agg(F.min("delivered_at").alias("accident_at"))
        left = parse_join_keys(first_seen, "data_inversa")
        left = left.groupBy(*ACCIDENT_KEYS, "accident_at").agg(F.count(F.lit(1)).alias("accidents"))

        scat = self.d.current(SURVEYS).select(F.col("file_name").alias(LINEAGE), F.col("delivered_at").alias("survey_at"))
        right = self.prepare_surveys().groupBy(*SURVEY_KEYS, LINEAGE).agg(F.count(F.lit(1)).alias("surveys"))
        right = right.join(self.d.small(scat), LINEAGE)
        cond = (
            (left["latitude"].eqNullSafe(right["latitude"]))
            & (left["longitude"].eqNullSafe(right["longitude"]))
            & (left["data_inversa"].eqNullSafe(right["data"]))
        )
        pairs = left.join(right, cond, "inner").select(
            LINEAGE, "accident_at", "survey_at", (F.col("accidents") * F.col("surveys")).alias("rows")
        )
        delay_days = F.floor((F.unix_micros("survey_at") - F.unix_micros("accident_at")) / F.lit(86_400_000_000))
        late = F.col("survey_at") > F.col("accident_at")
        return pairs.groupBy(LINEAGE).agg(
            F.sum("rows").alias("matched_rows"),
            F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_rows"),
            F.coalesce(F.max(F.when(late, delay_days)), F.lit(0)).cast("bigint").alias("max_delay_days"),
        )

    def survey_copy_fanout(self) -> DataFrame:
        """Pairs of survey file names sharing lines, with the number of shared lines.

        Lines are grouped by the set of file names holding them first, so pairs are only
        generated once per distinct set of names, never once per shared line.
        """
        cols = list(SURVEY_COLUMNS)
        lines = self.prepare_surveys().select(*cols, LINEAGE).distinct()
        names = lines.groupBy(*cols).agg(F.array_sort(F.collect_list(LINEAGE)).alias("names"))
        sets = names.filter(F.size("names") > 1).groupBy("names").agg(F.count(F.lit(1)).alias("lines"))
        first = sets.select("names", "lines", F.explode("names").alias("arquivo_a"))
        second = sets.select("names", F.explode("names").alias("arquivo_b"))
        pairs = first.join(second, "names").filter("arquivo_a < arquivo_b")
        return pairs.groupBy("arquivo_a", "arquivo_b").agg(F.sum("lines").cast("bigint").alias("shared_rows"))

    def road_condition_severity(self, band_width: int = 20) -> DataFrame:
        """Accident outcomes by the pavement condition of the matched survey.

        Over enriched rows that found a survey: the survey's ``icm`` condition index (0 to
        100, decimal comma) in bands of `band_width` points ('sem indice' when missing),
        crossed with the accident's severity class. Per cell: enriched rows, distinct
        accident ids, and the dead and badly hurt summed over distinct accident rows, so a
        survey repeated under several file names does not count an accident twice.
        """
        # An accident without a place or day has no survey of its road.
        e = self.enrich(match_nulls=False).filter(F.col(LINEAGE).isNotNull())
        icm = decimal_comma_number("icm")
        lo = (F.floor(icm / band_width) * band_width).cast("int")
        band = F.when(icm.isNull(), F.lit("sem indice")).otherwise(
            F.concat(lo.cast("string"), F.lit("-"), (lo + band_width).cast("string"))
        )
        e = e.withColumn("faixa_icm", band)
        per_row = gather_equal_rows(e, ACCIDENT_NEAR, self.d.tasks).groupBy("faixa_icm", *ACCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("linhas"))
        return per_row.groupBy("faixa_icm", "classificacao_acidente").agg(
            F.sum("linhas").cast("bigint").alias("linhas"),
            F.count_distinct("id").cast("bigint").alias("acidentes"),
            F.coalesce(F.sum("mortos"), F.lit(0)).cast("bigint").alias("mortos"),
            F.coalesce(F.sum("feridos_graves"), F.lit(0)).cast("bigint").alias("feridos_graves"),
        )

    # ------------------------------------------------------------ raw key domains

    def parse_dayfirst_dates(self) -> DataFrame:
        """Every distinct non-null date text of both row tables with its parsed date."""
        raw = self.d.accident_rows.select(F.col("data_inversa").alias("raw")).unionByName(
            self.d.survey_rows.select(F.col("data").alias("raw"))
        )
        distinct = raw.filter(F.col("raw").isNotNull()).distinct()
        return distinct.select("raw", dayfirst_date("raw").alias("parsed"))

    def standardize_coordinates(self) -> DataFrame:
        """Every distinct non-null coordinate text of both row tables with its value."""
        parts = [self.d.rows(ds).select(F.col(c).alias("raw")) for ds in DATASETS for c in ("latitude", "longitude")]
        raw = parts[0]
        for p in parts[1:]:
            raw = raw.unionByName(p)
        distinct = raw.filter(F.col("raw").isNotNull()).distinct()
        return distinct.select("raw", coordinate("raw").alias("value"))


# ---------------------------------------------------------------- header jobs


def skip_bad_files(d: Deliveries) -> DataFrame:
    """Per current delivery: data lines, over-long lines and whether the file is read."""
    return d.catalog().select(
        "file_id", "dataset", "file_name", "lines", "overflow_lines", F.col("kept").cast("boolean")
    )


def header_field_rows(d: Deliveries) -> DataFrame:
    """One row per header field of a current delivery."""
    cur = d.current()
    return cur.select("file_id", "dataset", "encoding", "delivered_at", F.explode("fields").alias("f")).select(
        "file_id", "dataset", "encoding", "delivered_at", "f.*"
    )


def drop_unnamed_columns(d: Deliveries) -> DataFrame:
    """Header fields dropped as unnamed columns (empty or named 'Unnamed...')."""
    return header_field_rows(d).filter("unnamed").select("file_id", "position", "header_name")


def repair_header_encoding(d: Deliveries) -> DataFrame:
    """Each kept header field's text after re-reading it as UTF-8."""
    return header_field_rows(d).filter(~F.col("unnamed")).select("file_id", "position", "repaired_name")


def normalize_column_names(d: Deliveries) -> DataFrame:
    """Each kept header field's normalised column name."""
    return header_field_rows(d).filter(~F.col("unnamed")).select("file_id", "position", "column_name")


def conform_to_schema(d: Deliveries) -> DataFrame:
    """Per current delivery: target columns present and missing, extra columns discarded."""
    cur = d.current()
    acc, sur = _lit_array(ACCIDENT_COLUMNS), _lit_array(SURVEY_SCHEMA)
    is_acc = F.col("dataset") == ACCIDENTS
    target = F.when(is_acc, acc).otherwise(sur)

    def provided(t: Column) -> Column:
        return F.array_contains("columns", t) | ((t == LINEAGE) & ~is_acc)

    return cur.select(
        "file_id",
        "dataset",
        F.filter(target, provided).alias("present_columns"),
        F.filter(target, lambda t: ~provided(t)).alias("missing_columns"),
        F.filter("columns", lambda c: ~F.array_contains(target, c)).alias("extra_columns"),
    )


def header_layout_groups(d: Deliveries) -> DataFrame:
    """Distinct header layouts (dataset, encoding, ordered column names) of current files."""
    return d.current().groupBy("dataset", "encoding", "columns").agg(
        F.count(F.lit(1)).alias("files"), F.min("delivered_at").alias("first_delivered_at")
    )


def merge_folder_deliveries(d: Deliveries) -> DataFrame:
    """The folder state after applying every delivery as an upsert keyed by file name."""
    stats = d.line_stats()
    deliveries = d.source_files.join(d.small(stats), "file_id", "left").withColumn(
        "lines", F.coalesce("lines", F.lit(0)).cast("bigint")
    )
    order = F.struct("delivered_at", "file_id")
    agg = deliveries.groupBy("dataset", "file_name").agg(
        F.max_by(F.struct("file_id", "delivered_at", "encoding", "lines"), order).alias("cur"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("lines").alias("all_lines"),
    )
    return agg.select(
        "dataset",
        "file_name",
        F.col("cur.file_id").alias("file_id"),
        F.col("cur.delivered_at").alias("delivered_at"),
        F.col("cur.encoding").alias("encoding"),
        F.col("cur.lines").alias("lines"),
        F.col("deliveries").cast("bigint"),
        (F.col("all_lines") - F.col("cur.lines")).cast("bigint").alias("replaced_lines"),
    )


def union_by_name(d: Deliveries) -> DataFrame:
    """All lines of the current readable files of both folders in one table, by column name.

    ``dataset`` and ``arquivo_origem`` tell where a line came from. A column is null in the lines of files
    whose header lacks it, so also where only the other folder has it."""
    stacked = [d.scan(ds).withColumn("dataset", F.lit(ds)) for ds in DATASETS]
    columns = dict.fromkeys(("dataset", LINEAGE, *ACCIDENT_COLUMNS, *SURVEY_COLUMNS))
    return stacked[0].unionByName(stacked[1], allowMissingColumns=True).select(*columns)


# ---------------------------------------------------------------- reports


def report_files(d: Deliveries) -> None:
    """Log one line per current file: read, or skipped whole. There is one row per file."""
    for r in skip_bad_files(d).orderBy("dataset", "file_name").toLocalIterator():
        if r["kept"]:
            log.info("read %s (%s): %d lines", r["file_name"], r["dataset"], r["lines"])
        else:
            log.warning("skipped %s (%s): %d of %d lines too long", r["file_name"], r["dataset"], r["overflow_lines"], r["lines"])


def report_missing_columns(d: Deliveries) -> None:
    """Log a warning for each current file that lacks target columns, naming them."""
    for r in conform_to_schema(d).filter(F.size("missing_columns") > 0).orderBy("file_id").toLocalIterator():
        log.warning("file %d (%s) lacks columns: %s", r["file_id"], r["dataset"], ", ".join(r["missing_columns"]))


# ---------------------------------------------------------------- query entry points


def _pipe(spark: SparkSession, data_dir: str) -> RoadPipeline:
    return RoadPipeline.from_parquet(spark, data_dir)


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).accident_scan()


def null_tokens_and_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).accident_typed()


def drop_blank_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).accident_nonblank()


def drop_duplicate_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).accident_distinct()


def prepare_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).prepare_accidents()


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).survey_scan()


def prepare_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).prepare_surveys()


def enrich_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the accidents, publish them with reports of each step, and return what is published."""
    return run_enrichment(Deliveries.from_parquet(spark, data_dir), published_folder(spark))


def enrich_accidents_sql_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).enrich(match_nulls=False)


def unmatched_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).unmatched_accidents()


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).join_match_rate()


def null_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).null_key_fanout()


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).preview_rows()


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and lines per folder, and log each file read or skipped."""
    pipe = _pipe(spark, data_dir)
    report_files(pipe.d)
    return pipe.ingest_audit()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).cleaning_audit()


def key_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).key_parse_quarantine()


def late_survey_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).late_survey_matches()


def survey_copy_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).survey_copy_fanout()


def road_condition_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).road_condition_severity()


def parse_dayfirst_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).parse_dayfirst_dates()


def standardize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).standardize_coordinates()


def skip_bad_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files are read, with a warning for each one skipped."""
    d = Deliveries.from_parquet(spark, data_dir)
    report_files(d)
    return skip_bad_files(d)


def drop_unnamed_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_unnamed_columns(Deliveries.from_parquet(spark, data_dir))


def repair_header_encoding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_header_encoding(Deliveries.from_parquet(spark, data_dir))


def normalize_column_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_column_names(Deliveries.from_parquet(spark, data_dir))


def conform_to_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which target columns each file has, with a warning for each file that lacks some."""
    d = Deliveries.from_parquet(spark, data_dir)
    report_missing_columns(d)
    return conform_to_schema(d)


def header_layout_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_layout_groups(Deliveries.from_parquet(spark, data_dir))


def merge_folder_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_folder_deliveries(Deliveries.from_parquet(spark, data_dir))


def union_by_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(Deliveries.from_parquet(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the prepared surveys as ';'-separated CSV; return its data lines."""
    folder = folder or published_folder(spark)
    surveys = _pipe(spark, data_dir).prepare_surveys()
    publish_csv(surveys, folder, "prepared_surveys")
    text = ", ".join(f"{c} string" for c in surveys.columns)
    return csv_records(read_published(spark, folder, "prepared_surveys", text))


def publish_enriched_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the enriched accidents as CSV and read them back with the declared types."""
    folder = folder or published_folder(spark)
    enriched = _pipe(spark, data_dir).enrich()
    publish_csv(enriched, folder, "enriched_accidents", compression="gzip")
    return read_published(spark, folder, "enriched_accidents", enriched.schema)


def run_enrichment(deliveries: Deliveries, out_folder: str, match_nulls: bool = True) -> DataFrame:
    """The whole job: report the files of both folders, clean and join them, publish the result as CSV,
    report what each step did, and return what is published.

    Rows are counted while they are written, so the reports cost no further pass over the data."""
    report_files(deliveries)
    report_missing_columns(deliveries)
    pipe = RoadPipeline(deliveries, watch=True)
    matched = Observation("matched")
    enriched = pipe.enrich(match_nulls)
    counted = enriched.observe(matched, F.count("*").alias("rows"), F.count("data").alias("dated"))
    publish_csv(counted, out_folder, "enriched_accidents", compression="gzip")
    for ds in DATASETS:
        rows = [pipe.watched[ds, step].get["rows"] for step in ("read", "filled", "distinct")]
        log.info("%s: %d rows in, %d blank removed, %d repeated removed, %d left", ds, rows[0], rows[0] - rows[1], rows[1] - rows[2], rows[2])
    rows, dated = matched.get["rows"], matched.get["dated"]
    log.info("left join done: %d output rows, match rate %s%%", rows, 100 * dated / rows if rows else None)
    return read_published(deliveries.source_files.sparkSession, out_folder, "enriched_accidents", enriched.schema)
