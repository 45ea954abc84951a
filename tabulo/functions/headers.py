"""Header-line handling: from a delivered file's first line (bytes) to normalised column names.

This runs once per delivered file, never per data row, so it is a small vectorised helper
over file metadata. The byte-level steps follow a common way such files are read: the
line is decoded as ISO-8859-1 and split on ';'; an empty field is named 'Unnamed: k'
(k = position - 1) and fields whose name starts with 'unnamed' in any case are dropped;
each remaining name is re-read as UTF-8 (dropping invalid byte sequences), which repairs
names from UTF-8 files and loses accented letters of names from ISO-8859-1 files.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_FIELD = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("header_name", T.StringType(), False),
        T.StructField("unnamed", T.BooleanType(), False),
        T.StructField("repaired_name", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
    ]
)
HEADER_FIELDS = T.ArrayType(HEADER_FIELD, containsNull=False)

_NOT_IDENTIFIER = re.compile(r"[^a-z0-9_]")
_UNDERSCORES = re.compile(r"_+")


def normalize_name(name: str) -> str:
    """NFKD to ASCII, lower-case, spaces to '_', keep [a-z0-9_], collapse and trim '_'.

    'KM-Final' gives 'kmfinal' and ' km  inicial ' gives 'km_inicial'. Idempotent.
    """
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    out = ascii_name.lower().replace(" ", "_")
    out = _NOT_IDENTIFIER.sub("", out)
    out = _UNDERSCORES.sub("_", out)
    return out.strip("_")


def repair_name(latin1_name: str) -> str:
    """Re-read a name decoded as ISO-8859-1 as UTF-8, dropping invalid byte sequences."""
    return latin1_name.encode("latin-1").decode("utf-8", errors="ignore")


def split_header(header: bytes) -> list[dict]:
    """All fields of one header line, named, repaired and normalised.

    Normalised names are made unique per file in position order ('a', 'a_2', 'a_3');
    a name that normalises to nothing becomes 'col_<position>'. Unnamed fields keep
    their header_name but get no repaired or normalised name.
    """
    fields = []
    seen: dict[str, int] = {}
    for i, raw in enumerate(header.decode("latin-1").split(";")):
        position = i + 1
        header_name = raw if raw != "" else f"Unnamed: {i}"
        unnamed = header_name.lower().startswith("unnamed")
        repaired = column = None
        if not unnamed:
            repaired = repair_name(header_name)
            base = normalize_name(repaired) or f"col_{position}"
            seen[base] = seen.get(base, 0) + 1
            column = base if seen[base] == 1 else f"{base}_{seen[base]}"
        fields.append(
            {
                "position": position,
                "header_name": header_name,
                "unnamed": unnamed,
                "repaired_name": repaired,
                "column_name": column,
            }
        )
    return fields


def plain_name(latin1_name: str, encoding: str) -> str:
    """The letters a-z and digits of a name decoded by its file's `encoding`, without accents or case, so that
    'KM-Final' and 'Observação' can be told in files of any encoding."""
    name = latin1_name.encode("latin-1").decode("latin-1" if encoding == "ISO-8859-1" else "utf-8", errors="ignore")
    letters = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return re.sub("[^a-z0-9]", "", letters.lower())


def bind_header(header: bytes, encoding: str, targets: Sequence[str]) -> dict:
    """Which fields of a header line hold which columns.

    ``positions`` has the field of every target, 0 if there is none: the field so named, or else the first
    whose plain name is the target's without '_'. Targets found only that way are in ``recovered``. All
    other named fields are in ``others``, with their normalised names."""
    fields = [f for f in split_header(header) if not f["unnamed"]]
    named, plain = {}, {}
    for f in fields:
        named.setdefault(f["column_name"], f["position"])
        plain.setdefault(plain_name(f["header_name"], encoding), f["position"])
    positions = [named.get(t) or plain.get(t.replace("_", ""), 0) for t in targets]
    return {
        "positions": positions,
        "recovered": [t for t, at in zip(targets, positions) if at and t not in named],
        "others": [{"column_name": f["column_name"], "position": f["position"]} for f in fields if f["position"] not in positions],
    }


BINDING = (
    T.StructType()
    .add("positions", T.ArrayType(T.IntegerType()))
    .add("recovered", T.ArrayType(T.StringType()))
    .add("others", T.ArrayType(T.StructType().add("column_name", "string").add("position", "integer")))
)


def header_binding(header_raw: str, encoding: str, targets: Sequence[str]) -> Column:
    """`bind_header` for a column of header lines."""
    targets = tuple(targets)

    @F.pandas_udf(BINDING)
    def bind(headers: pd.Series, encodings: pd.Series) -> pd.DataFrame:
        rows = [bind_header(bytes(h), e, targets) for h, e in zip(headers, encodings)]
        return pd.DataFrame(rows, columns=BINDING.names)

    return bind(header_raw, encoding)


@F.pandas_udf(HEADER_FIELDS)
def _header_fields_udf(headers: pd.Series) -> pd.Series:
    return headers.map(lambda h: None if h is None else split_header(bytes(h)))


def header_fields(header_raw: Column | str) -> Column:
    """array<struct<position, header_name, unnamed, repaired_name, column_name>> of a header."""
    c = F.col(header_raw) if isinstance(header_raw, str) else header_raw
    return _header_fields_udf(c)
