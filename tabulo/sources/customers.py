"""The bank-customer export: its columns, its table form and its CSV form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import null_if_token
from tabulo.session import prepare_session

CUSTOMER_ID = "customer_id"

# The 14 data columns of the export, in file order.
CUSTOMER_COLUMNS = (
    "idade",
    "genero",
    "renda_mensal",
    "saldo_conta",
    "score_credito",
    "possui_cartao_credito",
    "tipo_conta",
    "usa_app_mobile",
    "participa_programa_fidelidade",
    "satisfacao_geral",
    "numero_transacoes_mes",
    "media_valor_transacao",
    "atrasos_pagamento",
    "churn",
)

INTEGER_COLUMNS = ("idade", "score_credito", "satisfacao_geral", "numero_transacoes_mes", "atrasos_pagamento")
MONEY_COLUMNS = ("renda_mensal", "saldo_conta", "media_valor_transacao")
LABEL_COLUMNS = (
    "genero",
    "possui_cartao_credito",
    "tipo_conta",
    "usa_app_mobile",
    "participa_programa_fidelidade",
    "churn",
)

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as a table: ``customer_id`` and the 14 columns as raw text."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/bank_customers.parquet")


def read_customer_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the export as a UTF-8, comma-separated CSV with a header.

    Every cell stays text exactly as written (padding and accents kept); missing-value
    tokens become null and ``customer_id`` is bigint. ``multi_line`` allows quoted fields
    holding line breaks; it makes each file one split, so turn it off for large exports
    known to have none.
    """
    prepare_session(spark)
    schema = ", ".join(f"{c} string" for c in (CUSTOMER_ID, *CUSTOMER_COLUMNS))
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).schema(schema).csv(path)
    return raw.select(
        F.col(CUSTOMER_ID).try_cast("bigint").alias(CUSTOMER_ID),
        *[null_if_token(c).alias(c) for c in CUSTOMER_COLUMNS],
    )


def write_customer_csv(df: DataFrame, path: str) -> None:
    """Write customer rows as UTF-8, comma-separated CSV part files with a header into a
    new folder `path` (an existing folder is an error, never replaced)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
