"""Customer jobs: resolved master, assortments, cohorts, yearly growth, volume classes and potential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.functions.periods import month_index, timestamp_month_index, valid_period
from panelbrew.operators import customers as cu
from panelbrew.operators import features as ft
from panelbrew.operators import rankings
from panelbrew.operators.baskets import affinity_rules
from panelbrew.plans.features import category_panel, sales
from panelbrew.session import output_dir
from panelbrew.sources.schemas import BEER, NON_ALCOHOLIC
from panelbrew.sources.sinks import write_and_read, write_table
from panelbrew.sources.tables import read_staging_table


def known_month() -> Column:
    """True for sales rows whose month exists and had begun when the row was loaded."""
    period = F.col("id_periodo")
    return valid_period(period) & (month_index(period) <= timestamp_month_index(F.col("fecha_carga")))


def resolved_customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One master row per customer, so that joining it to sales multiplies nothing.

    Written to ``<output>/resolved_customer_master``. All original rows of customers whose rows
    contradict each other go to ``<output>/resolved_customer_master_quarantine``.
    """
    customers = read_staging_table(spark, base_dir, "base_clientes")
    resolved = write_and_read(spark, cu.resolve_rows(customers, "id_cliente"), output_dir(spark, "resolved_customer_master"))
    doubtful = resolved.where("conflicts <> ''").select("id_cliente")
    write_table(customers.join(doubtful, "id_cliente", "left_semi").select(*customers.columns),
                output_dir(spark, "resolved_customer_master_quarantine"))
    return resolved


def assortment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products to offer each buyer: the most widespread in its segment that it doesn't buy."""
    return cu.assortment_gaps(sales(spark, base_dir), read_staging_table(spark, base_dir, "base_clientes"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many beer and non-alcoholic customers of each first month still buy later, and how much."""
    rows = sales(spark, base_dir).where(F.col("id_categoria").isin(BEER, NON_ALCOHOLIC) & known_month())
    return cu.cohort_retention(ft.monthly_volume(rows, keys=("id_categoria", "id_cliente", "id_periodo")))


def volume_growth_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly volume change per category by customers gained, lost, growing and shrinking."""
    return cu.growth_bridge(sales(spark, base_dir))


def customer_segment_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth and purchase frequency of beer customers per segment, channel and district wealth."""
    panel = ft.customer_features(category_panel(spark, base_dir))
    return cu.segment_growth(panel, read_staging_table(spark, base_dir, "base_clientes"),
                             read_staging_table(spark, base_dir, "info_distritos"))


def customer_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's customers ranked by volume, their class A, B or C, and the class of the year before."""
    return rankings.abc_classes(sales(spark, base_dir))


def customer_peer_potential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beer volume that outlets lack to the best quarter of their peers in the last twelve months."""
    beer = sales(spark, base_dir).where((F.col("id_categoria") == BEER) & known_month())
    return rankings.peer_potential(beer, read_staging_table(spark, base_dir, "base_clientes"),
                                   read_staging_table(spark, base_dir, "info_distritos"))


def product_affinity_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers buy in the same month, as rules that name the missing one."""
    return affinity_rules(sales(spark, base_dir))
