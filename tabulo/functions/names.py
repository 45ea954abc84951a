"""Place names brought to one spelling. Spark has no Unicode decomposition, so these are pandas UDFs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ungarbled(text: str) -> str:
    """'São' for 'SÃ£o': text whose characters are the bytes of valid UTF-8 becomes that text, once."""
    try:
        return text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def plain_capitals(text: str) -> str:
    """'SAO JOSE' for ' são  josé': without accents and surplus white space, in capitals."""
    letters = [c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M")]
    return " ".join("".join(letters).upper().split())


@F.pandas_udf(T.StringType())
def repair_garbled(names: pd.Series) -> pd.Series:
    return names.map({n: ungarbled(n) for n in names.dropna().unique()})


@F.pandas_udf(T.StringType())
def place_name(names: pd.Series) -> pd.Series:
    return names.map({n: plain_capitals(n) for n in names.dropna().unique()})
