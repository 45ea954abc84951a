"""Column expressions that turn raw CSV text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and never fail a job: text that does not parse gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader treats as missing values. Matched against the whole cell,
# case-sensitively and without trimming.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Java regex fragments. \s is ASCII white space: space, tab, LF, VT, FF, CR.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_WHOLE = r"^([+-]?[0-9]+)([.]0+)?$"
_PLAIN_DECIMAL = r"^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the whole cell equals a missing-value token; the text otherwise."""
    if isinstance(c, str):
        # One call to Spark, not one for each token, as wide tables have many columns.
        listed = ", ".join("'{}'".format(t.replace("\\", "\\\\").replace("'", "\\'")) for t in tokens)
        return F.expr(f"case when `{c}` not in ({listed}) then `{c}` end")
    return F.when(~c.isin(*tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line ends included)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def strict_bigint(c: Column | str) -> Column:
    """Signed decimal digits, optionally padded with white space, within bigint range.

    '007' is 7, ' -3 ' is -3; '25.0', '1e2', '' and words are null.
    """
    digits = F.regexp_extract(as_column(c), _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def dayfirst_date(c: Column | str) -> Column:
    """Parse trimmed 'd/M/yyyy' (day first) or 'yyyy-M-d' text to a date.

    One or two digits for day and month, four for the year. Impossible days, two-digit
    years, times of day and words give null.
    """
    t = strip_ws(c)

    def build(y: Column, m: Column, d: Column) -> Column:
        iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        return iso.try_cast("date")

    day_first = build(
        F.regexp_extract(t, _DAY_FIRST, 3),
        F.regexp_extract(t, _DAY_FIRST, 2),
        F.regexp_extract(t, _DAY_FIRST, 1),
    )
    year_first = build(
        F.regexp_extract(t, _YEAR_FIRST, 1),
        F.regexp_extract(t, _YEAR_FIRST, 2),
        F.regexp_extract(t, _YEAR_FIRST, 3),
    )
    return F.when(t.rlike(_DAY_FIRST), day_first).when(t.rlike(_YEAR_FIRST), year_first)


def coordinate(c: Column | str, decimals: int = 5) -> Column:
    """Decimal-comma coordinate text to a double rounded half-to-even to `decimals` places.

    White space is deleted anywhere and every ',' becomes '.'; the rest must be a plain
    decimal number with an optional exponent, so '1.234,56', 'NaN' and 'Infinity' are null.
    Rounding is rint(x * 10^d) / 10^d in double arithmetic, which is the exact join key.
    """
    t = F.translate(F.regexp_replace(as_column(c), r"\s", ""), ",", ".")
    scale = float(10**decimals)
    x = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL_NUMBER), F.rint(x * F.lit(scale)) / F.lit(scale))


def decimal_comma_number(c: Column | str) -> Column:
    """Decimal-comma (or dot) number text as a double, white space ignored; else null."""
    t = F.translate(F.regexp_replace(as_column(c), r"\s", ""), ",", ".")
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def whole_int(c: Column | str) -> Column:
    """A plain decimal number with a whole value as int: '25' and '25.0' are 25; '25.7' is null.

    The text is trimmed first. Values outside the int range are null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(_PLAIN_WHOLE), F.regexp_extract(t, _PLAIN_WHOLE, 1).try_cast("int"))


def money(c: Column | str, precision: int = 16, scale: int = 2) -> Column:
    """A plain decimal number (dot decimals) rounded half up to cents, as decimal(16,2).

    '1234' and '1234.5' parse; '1.234,56', '1e3' and words are null; negatives are kept.
    Only the first three fraction digits decide half-up rounding to two places, so the
    value is cut there before rounding, which avoids double rounding.
    """
    t = strip_ws(c)
    whole = F.regexp_extract(t, _PLAIN_DECIMAL, 1)
    frac = F.rpad(F.regexp_extract(t, _PLAIN_DECIMAL, 3), 3, "0")
    exact = F.concat(whole, F.lit("."), frac).try_cast("decimal(38,3)")
    rounded = F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(_PLAIN_DECIMAL), rounded)


# Accented lower-case letters and their plain forms, for accent-blind label matching.
_ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñý"
_PLAIN = "aaaaaaeeeeiiiiooooouuuucny"


def fold_label(c: Column | str) -> Column:
    """Trim, lower-case and strip accents so label spellings can be compared."""
    return F.translate(F.lower(strip_ws(c)), _ACCENTED, _PLAIN)
