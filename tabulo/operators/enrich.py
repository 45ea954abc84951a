"""Enrich one table with another by place and day: a left equi-join on rounded coordinates
and a date.

Both sides carry ``latitude`` and ``longitude``; they appear once in the result, with the
left values. The right side's date column keeps its own name, so both dates survive. Any
other right column whose name clashes with a left column gets a suffix (``uf`` becomes
``uf_dnit``). Repeated right rows multiply the left row; a left row without a partner
appears once with nulls on the right.

By default a null key equals a null key, as in a dataframe merge: rows without a location
on one day pair with each other. ``match_nulls=False`` gives SQL semantics instead: right rows
with a null key are left out before the join, and left ones, which match nothing, are dealt
over all tasks rather than to the one their null key names. Either way the plan is a hash or sort-merge equi-join: Spark turns a null-safe equality into a
(coalesced value, is-null flag) key pair, so no nested-loop join is ever planned.

A key may have very many rows on either side, null keys above all. Adaptive execution splits
the left side of such a join, but hands every part all right rows of the key. So right rows of
keys with more than ``SPLIT_ROWS`` are dealt to several groups, and their left rows are copied
to each. Every pair still meets exactly once.

Rows that are cleaned first can be dealt by their future key already then (``Meeting``): removing
repeated rows and joining take one shuffle together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIGHT_SUFFIX = "_dnit"
# Right rows of one key that a task may have to hold.
SPLIT_ROWS = 100_000
# Keys that are split at most, the largest ones: they are broadcast. Others would hold under 1/1000 of all rows.
SPLIT_KEYS = 1000
# Tasks that the left rows of one incomplete key are dealt over by a `Meeting`.
SPREAD = 8


def check_keys(df: DataFrame, keys: Sequence[str], side: str) -> None:
    """Raise KeyError naming the side and the first join-key column that `df` lacks."""
    for c in keys:
        if c not in df.columns:
            raise KeyError(f"join key column missing on the {side} side: {c}")


def _same(a_keys: Sequence[str], b_keys: Sequence[str]) -> Column:
    """Whether all keys are equal, null equal to null."""
    cond = F.lit(True)
    for x, y in zip(a_keys, b_keys):
        cond = cond & F.col(x).eqNullSafe(F.col(y))
    return cond


def _large_keys(keys: DataFrame, names: Sequence[str]) -> DataFrame:
    """The keys with over SPLIT_ROWS rows, under other `names`, with their number of ``__groups``; broadcast."""
    sizes = keys.toDF(*names).groupBy(*names).agg(F.count("*").alias("__rows"))
    large = sizes.filter(F.col("__rows") > SPLIT_ROWS).orderBy(F.desc("__rows"), *names).limit(SPLIT_KEYS)
    return F.broadcast(large.select(*names, F.ceil(F.col("__rows") / SPLIT_ROWS).alias("__groups")))


def _join_in_groups(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """Left join with `columns` of `right` where keys are equal, with the right rows of those keys in groups
    that are large in `keys`."""
    names = [f"__key_{i}" for i in range(len(right_keys))]
    large = _large_keys(keys, names)

    def grouped(df: DataFrame, keys: Sequence[str], group: Column, marker: str) -> DataFrame:
        found = df.join(large, _same(keys, names), "left")
        return found.select(*df.columns, group.alias(marker), F.col("__groups").isNotNull().alias(f"{marker}_split"))

    groups = F.coalesce("__groups", F.lit(1))
    l = grouped(left, left_keys, F.explode(F.sequence(F.lit(0), groups - 1)), "__left")
    r = grouped(right, right_keys, F.pmod(F.xxhash64(*right.columns), groups), "__right")
    joined = l.join(r, _same(left_keys, right_keys) & (F.col("__left") == F.col("__right")), "left")
    # A split key has partners for sure; a group of it without any is no missing partner.
    joined = joined.filter(~F.col("__left_split") | F.col("__right").isNotNull())
    return joined.select(*left.columns, *columns)


class Meeting:
    """Deals the rows of two tables by the keys that they will be joined on, before equal rows are removed.

    ``left`` and ``right`` add the columns MARKS to a table, the same to equal rows. PLACE is equal for partners
    only; the keys are numbers and dates, whose text tells them apart. When both tables are then dealt by
    PLACE, equal rows meet and so do partners, and the join needs no further shuffle. Adaptive
    execution can't split tasks that do more than join, so right rows of keys that are large in `right_keys`
    are dealt in groups, and left rows with an incomplete key over SPREAD tasks. Rows of the other side are
    copied for that: LEFT_ONCE and RIGHT_ONCE hold for one copy of each row."""

    PART, PLACE = MARKS = ("__part", "__place")
    LEFT_ONCE = f"{PART} < {2 * SPREAD}"
    RIGHT_ONCE = f"{PART} % {SPREAD} = 0"

    def __init__(self, right_keys: DataFrame | None = None, match_nulls: bool = True):
        self.match_nulls = match_nulls
        self.large = None
        if match_nulls and right_keys is not None:
            self.names = [f"__key_{i}" for i in range(len(right_keys.columns))]
            self.large = _large_keys(right_keys, self.names)

    def left(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        groups = F.explode(F.when(F.col("__groups").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(1).cast("long"), "__groups")))
        return self._marked(df, keys, groups, lambda complete, row: F.when(complete, 0).otherwise(F.pmod(row, F.lit(SPREAD))), "left")

    def right(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        group = F.coalesce(F.pmod(F.xxhash64(*df.columns), "__groups") + 1, F.lit(0))
        every = F.sequence(F.lit(0), F.lit(SPREAD - 1))
        return self._marked(df, keys, group, lambda complete, row: F.explode(F.when(complete, F.array(F.lit(0))).otherwise(every)), "right")

    def _marked(self, df: DataFrame, keys: Sequence[Column], group: Column, turn: Callable[[Column, Column], Column], side: str) -> DataFrame:
        own = [f"__own_{i}" for i in range(len(keys))]
        found = df.select("*", *[k.alias(name) for k, name in zip(keys, own)])
        complete, row = F.lit(True), F.xxhash64(*df.columns)
        texts = []
        for c in own:
            complete = complete & F.col(c).isNotNull()
            text = F.coalesce(F.col(c).cast("string"), F.lit("null"))
            texts.append(F.when(text == "-0.0", "0.0").otherwise(text))
        if not self.match_nulls:
            place = F.when(complete, F.concat_ws(" ", *texts)).otherwise(F.concat_ws(" ", F.lit(side), row))
            return found.select(*df.columns, F.lit(0).alias(self.PART), place.alias(self.PLACE))
        if self.large is None:
            found = found.withColumn("__group", F.lit(0))
        else:
            found = found.join(self.large, _same(own, self.names), "left").select(*df.columns, *own, group.alias("__group"))
        found = found.select("*", turn(complete, row).alias("__turn"))
        # Rows of keys that aren't split have group 0.
        part = (F.col("__group") * SPREAD + F.col("__turn")).cast("int")
        return found.select(*df.columns, part.alias(self.PART), F.concat_ws(" ", *texts, part).alias(self.PLACE))


def geo_date_left_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str] = ("latitude", "longitude", "data_inversa"),
    right_keys: Sequence[str] = ("latitude", "longitude", "data"),
    match_nulls: bool = True,
    suffix: str = RIGHT_SUFFIX,
    left_name: str = "accidents",
    right_name: str = "surveys",
    meeting: Meeting | None = None,
) -> DataFrame:
    """Left-join `right` onto `left` where every key pair is equal.

    With `meeting`, both sides have its marks already; it then tells whether nulls match."""
    check_keys(left, left_keys, left_name)
    check_keys(right, right_keys, right_name)

    # Right key columns named like a left column are join-only; the left value is kept.
    shared = {r for l, r in zip(left_keys, right_keys) if l == r}
    out_names: list[tuple[str, str]] = []
    renamed: list[Column] = []
    key_alias = {}
    for c in right.columns:
        if c in shared:
            alias = f"__right_{c}"
            key_alias[c] = alias
            renamed.append(F.col(c).alias(alias))
        else:
            name = f"{c}{suffix}" if c in left.columns else c
            renamed.append(F.col(c).alias(name))
            out_names.append((c, name))
    r = right.select(*renamed)
    r_keys = [key_alias.get(c, c) for c in right_keys]

    if meeting is not None:
        marks = [f"{c}{suffix}" for c in Meeting.MARKS]
        joined = left.join(r, F.col(Meeting.PLACE) == F.col(marks[1]), "left")
        # A split key has partners for sure; a group of it without any is no missing partner.
        joined = joined.filter((F.col(Meeting.PART) < SPREAD) | F.col(marks[1]).isNotNull())
        return joined.select(*[c for c in left.columns if c not in Meeting.MARKS], *[name for _, name in out_names if name not in marks])
    if match_nulls:
        return _join_in_groups(left, r, left_keys, r_keys, [name for _, name in out_names], right.select(*right_keys))
    complete = F.lit(True)
    for lk in left_keys:
        complete = complete & F.col(lk).isNotNull()
    spread = F.when(complete, F.xxhash64(*left_keys)).otherwise(F.xxhash64(*left.columns))
    l = left.withColumn("__spread", spread)
    r = r.dropna(subset=r_keys).withColumn("__right_spread", F.xxhash64(*r_keys))
    cond = l["__spread"] == r["__right_spread"]
    for lk, rk in zip(left_keys, r_keys):
        cond = cond & (l[lk] == r[rk])
    return l.join(r, cond, "left").select(*[l[c] for c in left.columns], *[r[name] for _, name in out_names])
