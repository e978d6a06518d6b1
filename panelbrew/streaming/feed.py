"""The sales feed read as a stream of Parquet files with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelbrew.sources.schemas import VENTA_HISTORICA


def read_sales_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, recursive: bool = True) -> DataFrame:
    """Stream the Parquet files under ``source_dir`` as they land, by default with its sub-folders.

    Files are taken oldest first, so a landing folder written in load order is read in
    ``fecha_carga`` order. ``file_glob`` selects file names, e.g. ``venta_historica.parquet``
    to stream one table of a folder that holds several.
    """
    reader = (spark.readStream.schema(VENTA_HISTORICA)
              .option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", str(recursive).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
