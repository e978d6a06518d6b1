"""Declared schemas of the four staging tables.

Column names are the source system's own (Spanish). Every job reads through these
schemas so a drifted source fails loudly instead of yielding silently wrong rows.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Sales history at customer, month (yyyyMM) and SKU grain; liq_um is hectolitres.
VENTA_HISTORICA = _struct(
    ("id_categoria", IntegerType()),
    ("id_cliente", LongType()),
    ("id_periodo", IntegerType()),
    ("tipo_mix", StringType()),
    ("id_sku_venta", LongType()),
    ("liq_um", DoubleType()),
    ("fecha_carga", TimestampType()),
)

# Customer master: outlet, its district and municipality, segment, channel, licence.
BASE_CLIENTES = _struct(
    ("id_cliente", LongType()),
    ("id_barrio", LongType()),
    ("id_comuna", LongType()),
    ("segmento", StringType()),
    ("canal", StringType()),
    ("descr_flag_patente", StringType()),
)

# District demographics.
INFO_DISTRITOS = _struct(
    ("id_barrio", LongType()),
    ("indice_gse", DoubleType()),
    ("n_habitantes", LongType()),
    ("n_ptos_interes", LongType()),
    ("superficie_km2", DoubleType()),
    ("densidad_hab", DoubleType()),
)

# Monthly macro-economic indicators.
DATOS_MACRO = _struct(
    ("id_periodo", IntegerType()),
    ("uf", DoubleType()),
    ("dolar", DoubleType()),
    ("ipc", DoubleType()),
    ("imacec", DoubleType()),
    ("tpm", DoubleType()),
    ("tasa_desempleo", DoubleType()),
)

SCHEMAS = {
    "venta_historica": VENTA_HISTORICA,
    "base_clientes": BASE_CLIENTES,
    "info_distritos": INFO_DISTRITOS,
    "datos_macro": DATOS_MACRO,
}

STAGING_TABLES = tuple(SCHEMAS)

# The six sales columns every extract carries (the load timestamp is staging metadata).
SALES_COLUMNS = ("id_categoria", "id_cliente", "id_periodo", "tipo_mix", "id_sku_venta", "liq_um")

# Natural keys of each table (none is enforced by the source).
TABLE_KEYS = {
    "venta_historica": ("id_cliente", "id_periodo", "id_sku_venta"),
    "base_clientes": ("id_cliente",),
    "info_distritos": ("id_barrio",),
    "datos_macro": ("id_periodo",),
}

# Product categories used by the analyses.
BEER = 1
NON_ALCOHOLIC = 3
