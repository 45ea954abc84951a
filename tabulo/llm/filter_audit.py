"""How document filters interact: what each removes depends on those before it.

Five filters fail a document

* A: with fewer than MIN_WORDS words;
* B: with less than MIN_DIFFERENT different words in a hundred;
* C: with more than MAX_CAPITALS letters A-Z in a hundred characters;
* D: that holds one of the characters ``#$%&*|``;
* E: whose text a document with a smaller id has too.

Words and different words are row sums and entry counts of a document-term matrix. Whatever the
order, a filter's effect depends only on which filters a document fails, so documents are counted
by that, and all orders are worked out from the counts.

Defined cases: a null text is empty; a null language is the part ''; a null ``doc_id`` is smaller
than any other and has no labels; of labels that repeat a ``doc_id``, any 1 counts; rows that repeat
a ``doc_id`` are documents of their own, none of which is a copy of another. An empty table gives no
rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import checkpointed, limit_batches, read_table
from tabulo.llm.term_matrix import document_term_matrix, word_counts

MIN_WORDS, MIN_DIFFERENT, MAX_CAPITALS = 100, 80, 10
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"
NO_ID = -(2**63)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted alike: ``part``, ``good`` and ``toxic``, ``failed`` (the letters of the filters
    that they fail) and ``n``.

    `docs` has ``doc_id``, ``text`` and ``part``; `labels` has ``quality`` and ``toxic`` (0 or 1) of some."""
    limit_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        "part", text.alias("text"), F.sha2(text, 256).alias("digest"),
        (100 * capitals > MAX_CAPITALS * F.length(text)).alias("capitals"), text.rlike(SYMBOLS).alias("symbols"),
    )
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")
    )
    rows = word_counts(document_term_matrix(rows)).join(labels, "doc_id", "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    fails = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_different") < MIN_DIFFERENT * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
    }
    alike = ["digest", "part", "good", "toxic", "failed"]
    rows = rows.withColumn("failed", F.concat(*[F.when(c, letter).otherwise("") for letter, c in fails.items()]))
    # Copies are counted together, so that a text with very many of them is a few rows. The first
    # document of a text is no copy; rows that repeat its id aren't either.
    rows = rows.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    rows = rows.groupBy(*alike).agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
    rows = checkpointed(rows)  # used twice below
    first = rows.groupBy("digest").agg(F.min("first.doc_id").alias("first_id"))
    rows = rows.join(first, "digest")
    originals = F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    counts = F.array(
        F.struct("failed", originals.alias("n")),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - originals).alias("n")),
    )
    rows = rows.select("part", "good", "toxic", F.inline(counts))
    return rows.groupBy("part", "good", "toxic", "failed").agg(F.sum("n").alias("n"))


def all_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes in every order, from documents counted by `failed_filters`."""
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = F.array(*[F.lit(i) for i in range(1, len(FILTERS) + 1)])
    rows = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(steps))
    letter = F.expr("substring(filter_order, step, 1)")
    fails = F.expr("instr(failed, substring(filter_order, step, 1)) > 0")
    earlier = F.expr("length(translate(substring(filter_order, 1, step - 1), failed, '')) < step - 1")

    def total(condition) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    removed = fails & ~earlier
    out = rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"),
        total(removed).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    out = out.withColumn("letter", letter)
    shares = out.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return out.join(shares, ["part", "letter"]).drop("letter")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' effects on the documents of each language, in every order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    return all_orders(failed_filters(docs, read_table(spark, data_dir, "labels")))
