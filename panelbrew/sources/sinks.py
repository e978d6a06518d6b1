"""Writes that survive a stop and never delete: every write lands in a fresh run folder.

A table written by a job is a folder holding one ``run=<id>`` sub-folder per completed or
interrupted write. Run ids sort by time. Spark's committer adds ``_SUCCESS`` only when a
write finished, so readers take the newest run that has it: a rerun after a stop
replaces the visible table whole, an interrupted write is never read, and nothing is
removed to get there.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from panelbrew.sources.storage import child_folders, committed


def new_run_id() -> str:
    """A time-ordered, unique folder id."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_run(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
              run_id: str | None = None) -> str:
    """Write ``df`` to a new run folder under ``path`` and return that folder."""
    target = f"{path.rstrip('/')}/run={run_id or new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The newest committed run folder of a table, or None."""
    runs = [name for name in child_folders(spark, path) if name.startswith("run=")]
    for name in sorted(runs, reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if committed(spark, folder):
            return folder
    return None


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    folder = latest_run(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed run under {path}")
    return spark.read.format(fmt).load(folder)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Replace the visible table at ``path`` whole by writing a new run; returns its folder."""
    return write_run(df, path, fmt, partition_by)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new run and return the stored copy; the read cuts the lineage."""
    return spark.read.parquet(write_table(df, path))


def write_report(tables: dict[str, DataFrame], path: str, fmt: str = "parquet",
                 parallel: int = 4) -> dict[str, str]:
    """Write each named report table as a new run under ``<path>/<name>``.

    All tables of one call share a run id. Up to ``parallel`` tables are written at once:
    report tables are small jobs, and submitting several keeps the cluster busy while
    each one waits on its few tasks. Returns the folder written for every table.
    """
    run_id = new_run_id()

    def write(item):
        name, df = item
        return name, write_run(df, f"{path.rstrip('/')}/{name}", fmt, run_id=run_id)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(write, tables.items()))
