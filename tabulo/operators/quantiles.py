"""Exact and approximate quantiles without sorting or buffering a whole column.

Spark's exact ``percentile`` keeps every value of a group in one task's memory, so it does
not scale to a column of billions of values. Exact selection here takes two jobs for any
number of columns:

1. one aggregation gives, per column, the count and ``percentile_approx`` values (a
   Greenwald-Khanna sketch with rank error at most n/accuracy) bracketing each wanted
   rank from below and above;
2. one grouped count gives, per column, the number of values between the brackets and the
   count of every distinct value inside one. Each wanted quantile has its own bracket of
   about 4n/accuracy ranks, so at most that many values (a value repeated a billion times is
   one row) are collected to the driver.

The order statistics are then read off the small sorted (value, count) lists and
interpolated exactly (``Fraction`` / ``Decimal``), as linear-interpolation quantiles do:
quantile q sits at position q * (n - 1) of the sorted non-null values.
"""

from __future__ import annotations

import decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000


def _clamp(q: float) -> float:
    return min(1.0, max(0.0, q))


def _merged(spans) -> list[tuple]:
    """Spans (lowest, highest value) in order, overlapping ones joined."""
    out: list[tuple] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _ranks(q: Fraction, n: int) -> tuple[int, int, Fraction]:
    p = q * (n - 1)
    lo = p.numerator // p.denominator
    hi = -(-p.numerator // p.denominator)
    return lo, hi, p - lo


def exact_quantiles_by_column(
    df: DataFrame, wanted: dict[str, list], accuracy: int = SKETCH_ACCURACY
) -> dict[str, list]:
    """Linear-interpolation quantiles of the non-null values of several columns.

    `wanted` maps a column to its quantiles (Fractions or floats). Returns the same keys
    with one value per quantile: Decimal for decimal columns, float otherwise, None for a
    column without non-null values.
    """
    cols = list(wanted)
    fr = {c: [q if isinstance(q, Fraction) else Fraction(q) for q in wanted[c]] for c in cols}
    probe = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    counts = {c: probe[f"n{i}"] for i, c in enumerate(cols)}

    sketch_qs = {}
    for c in cols:
        n = counts[c]
        if n == 0:
            continue
        margin = max(2.0 / accuracy, 3.0 / n)
        qs = []
        for q in fr[c]:
            lo, hi, _ = _ranks(q, n)
            for r in (lo, hi):
                base = r / (n - 1) if n > 1 else 0.0
                qs += [_clamp(base - margin), _clamp(base + margin)]
        sketch_qs[c] = qs
    if not sketch_qs:
        return {c: [None for _ in wanted[c]] for c in cols}

    aggs = []
    for i, c in enumerate(cols):
        if c in sketch_qs:
            aggs += [F.percentile_approx(c, sketch_qs[c], accuracy).alias(f"p{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    sk = df.agg(*aggs).first()
    brackets = {}
    for i, c in enumerate(cols):
        if c not in sketch_qs:
            continue
        lows = [sk[f"lo{i}"] if q == 0.0 else v for q, v in zip(sketch_qs[c][::2], sk[f"p{i}"][::2])]
        highs = [sk[f"hi{i}"] if q == 1.0 else v for q, v in zip(sketch_qs[c][1::2], sk[f"p{i}"][1::2])]
        brackets[c] = _merged(zip(lows, highs))

    # One read for all columns. A value outside the brackets only counts towards its gap.
    entries = []
    for c, spans in brackets.items():
        v = F.col(c)
        passed, inside = F.lit(0), F.lit(False)
        for lo, hi in spans:
            passed += (v > F.lit(hi)).cast("int")
            inside |= v.between(F.lit(lo), F.lit(hi))
        entries.append(F.struct(F.lit(c).alias("column"), passed.alias("passed"), F.when(inside, v.cast("string")).alias("value")))
    entry = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").filter(F.col("passed").isNotNull())
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    table: dict[str, list] = {c: [] for c in brackets}
    for r in entry.groupBy("column", "passed", "value").count().collect():
        c, inside = r["column"], r["value"] is not None
        table[c].append((r["passed"], inside, _parse(r["value"], types[c]) if inside else 0, r["count"]))

    out = {}
    for c in cols:
        if c not in brackets:
            out[c] = [None for _ in wanted[c]]
            continue
        ordered = sorted(table[c])
        n = counts[c]

        def at(rank: int):
            seen = 0
            for _, inside, value, count in ordered:
                seen += count
                if rank < seen:
                    if inside:
                        return value
                    break
            raise RuntimeError(f"rank {rank} of {c} fell outside its bracket")

        res = []
        for q in fr[c]:
            lo_r, hi_r, frac = _ranks(q, n)
            a, b = at(lo_r), at(hi_r)
            if isinstance(a, decimal.Decimal):
                ctx = decimal.Context(prec=60)
                fd = ctx.divide(decimal.Decimal(frac.numerator), decimal.Decimal(frac.denominator))
                res.append(ctx.add(a, ctx.multiply(ctx.subtract(b, a), fd)))
            else:
                res.append(float(Fraction(a) + (Fraction(b) - Fraction(a)) * frac))
        out[c] = res
    return out


def _parse(text: str, type_name: str):
    if type_name.startswith("decimal"):
        return decimal.Decimal(text)
    if type_name in ("integer", "long", "short", "byte"):
        return int(text)
    return float(text)


def exact_quantiles(df: DataFrame, column: str, qs: list, accuracy: int = SKETCH_ACCURACY) -> list:
    """Linear-interpolation quantiles of one column (see ``exact_quantiles_by_column``)."""
    return exact_quantiles_by_column(df, {column: list(qs)}, accuracy)[column]


def exact_median(df: DataFrame, column: str):
    """Median of the non-null values; an even count takes the mean of the two middle ones."""
    return exact_quantiles(df, column, [Fraction(1, 2)])[0]


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000):
    """Single-pass sketch quantiles: each result is a value of the column whose rank is
    within n/accuracy of q * (n - 1)."""
    row = df.agg(F.percentile_approx(column, list(qs), accuracy).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None for _ in qs]


def most_frequent_by_column(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Per column, the most frequent non-null value (ties to the smallest), in one job.

    Meant for low-cardinality columns such as standardised labels: the grouped counts,
    one row per column and distinct value, are collected.
    """
    parts = [df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.filter(F.col("value").isNotNull()).groupBy("column", "value").count().collect()
    best: dict[str, tuple[int, str]] = {}
    for r in counts:
        key = (-r["count"], r["value"].encode("utf-8"))
        if r["column"] not in best or key < best[r["column"]][0]:
            best[r["column"]] = (key, r["value"])
    return {c: best[c][1] if c in best else None for c in columns}


def most_frequent(df: DataFrame, column: str):
    """The most frequent non-null value of one column, ties to the smallest."""
    return most_frequent_by_column(df, [column])[column]
