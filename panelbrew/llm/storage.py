"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelbrew.session import output_dir
from panelbrew.sources.sinks import new_run_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written and read back.

    Later steps then start from files, so a lost executor costs no earlier step and values
    such as generated row numbers stay as they were.
    """
    folder = f"{output_dir(df.sparkSession, f'corpus/{name}')}/run={new_run_id()}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)
