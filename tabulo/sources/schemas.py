"""Target schemas of the road datasets and their dataset names."""

from __future__ import annotations

ACCIDENTS = "acidentes"
SURVEYS = "levantamentos"
DATASETS = (ACCIDENTS, SURVEYS)

# The 32 accident columns, in target order.
ACCIDENT_COLUMNS = (
    "id",
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "causa_principal",
    "causa_acidente",
    "ordem_tipo_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "id_veiculo",
    "tipo_veiculo",
    "marca",
    "ano_fabricacao_veiculo",
    "estado_fisico",
    "idade",
    "sexo",
    "ilesos",
    "feridos_leves",
    "feridos_graves",
    "mortos",
    "latitude",
    "longitude",
)

# Accident columns holding whole numbers.
ACCIDENT_INTEGER_COLUMNS = (
    "id",
    "br",
    "ordem_tipo_acidente",
    "id_veiculo",
    "ano_fabricacao_veiculo",
    "idade",
    "ilesos",
    "feridos_leves",
    "feridos_graves",
    "mortos",
)

# The survey target schema, in target order; arquivo_origem is the source file's name.
SURVEY_SCHEMA = (
    "uf",
    "rodovia",
    "km_inicial",
    "km_final",
    "extensao_km",
    "data",
    "latitude",
    "longitude",
    "icmnp",
    "arquivo_origem",
    "observacao",
    "icc",
    "icp",
    "icm",
)

LINEAGE = "arquivo_origem"

# The 13 survey columns read from the files.
SURVEY_COLUMNS = tuple(c for c in SURVEY_SCHEMA if c != LINEAGE)

# Join keys: (latitude, longitude, date) on each side.
ACCIDENT_KEYS = ("latitude", "longitude", "data_inversa")
SURVEY_KEYS = ("latitude", "longitude", "data")

# What the rows of one accident share.
ACCIDENT_NEAR = ("id", "data_inversa")


def target_columns(dataset: str) -> tuple[str, ...]:
    """Columns a file of `dataset` is read into (without the lineage column)."""
    return ACCIDENT_COLUMNS if dataset == ACCIDENTS else SURVEY_COLUMNS
