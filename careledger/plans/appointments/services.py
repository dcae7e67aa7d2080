"""Manually maintained lookup that maps a service to its specialty group, service line and class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger import layouts
from careledger.functions.expressions import all_not_null
from careledger.functions.text import normalise_key
from careledger.operators.columns import blank_to_null, fill_nulls_from
from careledger.operators.joins import skew_left_join
from careledger.operators.sequences import first_per_key
from careledger.sources.reports import read_report

MAPPING_COLUMNS = ("specialty_group", "service_line", "service_class")


def normalised_lookup(services: DataFrame) -> DataFrame:
    """Convert blank lookup values to null and normalise ``service``, keeping all rows."""
    return blank_to_null(services, layouts.SERVICES).withColumn(
        "service", normalise_key("service")
    )


def _service_key() -> Column:
    """Build a null-safe join key. The upper-case sentinel cannot match a lower-cased service."""
    return F.coalesce("service", F.lit("NULL"))


def deduplicate_lookup(services: DataFrame) -> DataFrame:
    """Deduplicate the lookup by normalised service, keeping the first row in source order."""
    keyed_df = normalised_lookup(services).withColumn("service_key", _service_key())
    return first_per_key(keyed_df, ["service_key"], "row_ord").drop("row_ord")


def lookup_dimension(services: DataFrame) -> DataFrame:
    """Return the first row per service with an ``entries`` count and a ``conflicting`` flag."""
    mapping = F.struct(*MAPPING_COLUMNS)
    grouped = normalised_lookup(services).groupBy("service")
    return grouped.agg(
        F.min(F.struct("row_ord", *MAPPING_COLUMNS)).alias("winner"),
        F.count("*").alias("entries"),
        (F.min(mapping) != F.max(mapping)).alias("conflicting"),
    ).select("service", "winner.*", "entries", "conflicting")


def load_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Load the dimension from CSV, XLSX or Parquet; fail fast on missing input or a bad schema."""
    return lookup_dimension(read_report(spark, location, layouts.SERVICES))


def map_services(df: DataFrame, services: DataFrame) -> DataFrame:
    """Normalise ``service``, left join the lookup and flag ``incomplete`` mappings.

    The join is null-safe, and the lookup is deduplicated first to prevent fan-out.
    """
    normalised_df = df.withColumn("service", normalise_key("service"))
    keyed_df = normalised_df.withColumn("service_key", _service_key())
    lookup_df = deduplicate_lookup(services).drop("service")
    mapped_df = skew_left_join(
        keyed_df, lookup_df, ["service_key"], row_id=["row_ord"]
    ).drop("service_key")
    return mapped_df.withColumn("incomplete", ~all_not_null(MAPPING_COLUMNS))


def fill_mapping(mapped_df: DataFrame) -> DataFrame:
    """Fill a null specialty group or service line from ``service``. The class is never filled."""
    return fill_nulls_from(mapped_df, ["specialty_group", "service_line"], "service")
