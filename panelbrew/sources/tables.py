"""Validated table reads and the projected category extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelbrew.sources.schemas import SALES_COLUMNS, SCHEMAS


class SchemaMismatchError(ValueError):
    """A source lacks a declared column or stores it with another type."""


def _check_schema(found: StructType, declared: StructType, path: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str | None, schema: StructType | None = None,
               columns: list[str] | tuple[str, ...] | None = None,
               where: Column | str | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan a table with a declared schema, optionally projected and filtered.

    The stored schema (file footers, or the database's column types for ``fmt="jdbc"``)
    is checked against ``schema`` first, so missing or retyped columns raise
    :class:`SchemaMismatchError`. Projection and the filter are plain DataFrame
    operations, so Catalyst prunes columns and pushes the predicate into the Parquet scan
    or the database query. A JDBC read takes ``url``, ``dbtable`` (or ``query``) and, for
    a partitioned read, ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``options``; ``path`` is then unused.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    source = path if path is not None else (options or {}).get("dbtable", fmt)
    if fmt == "jdbc":
        df = reader.load()
        if schema is not None:
            _check_schema(df.schema, schema, source)
            df = df.select(*schema.names)
    elif schema is not None:
        _check_schema(reader.load(path).schema, schema, source)
        df = spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
    else:
        df = reader.load(path)
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


@dataclass(frozen=True)
class StagingTables:
    """The four staging tables as DataFrames (lazy scans)."""

    venta_historica: DataFrame
    base_clientes: DataFrame
    info_distritos: DataFrame
    datos_macro: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "venta_historica": self.venta_historica,
            "base_clientes": self.base_clientes,
            "info_distritos": self.info_distritos,
            "datos_macro": self.datos_macro,
        }


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_staging(spark: SparkSession, base_dir: str) -> StagingTables:
    """Read the four staging tables stored as ``<base_dir>/<name>.parquet``."""
    frames = {name: read_table(spark, table_path(base_dir, name), schema)
              for name, schema in SCHEMAS.items()}
    return StagingTables(**frames)


def read_staging_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, name), SCHEMAS[name])


def sales_extract(sales: DataFrame, category: int) -> DataFrame:
    """The six sales columns of one category's lines, values exactly as stored."""
    return sales.where(F.col("id_categoria") == F.lit(category)).select(*SALES_COLUMNS)


def run_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run an analyst SQL statement with each DataFrame visible as a view of its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
