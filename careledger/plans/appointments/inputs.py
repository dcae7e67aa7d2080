"""The three inputs of the appointment job and their shared cleaning steps."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger import layouts
from careledger.functions.dates import parse_day_first, wait_days
from careledger.functions.text import title_case
from careledger.operators.columns import blank_to_null
from careledger.plans.appointments.vocabulary import CATEGORIES
from careledger.sources.reports import read_report
from careledger.sources.tables import read_table

_REPORT_COLUMNS = frozenset(layouts.BOOKINGS + layouts.AGENDA)


@dataclass(frozen=True)
class AppointmentInputs:
    """The raw booking report, agenda report and service lookup, each with a ``row_ord`` column.

    ``scope`` lists extra columns in both reports, such as the delivery folder, that partition them
    into independent runs. Joins, slots and groups never cross scopes, so one pass handles all runs.
    """

    bookings: DataFrame
    agenda: DataFrame
    services: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> AppointmentInputs:
        """Load the three input tables from ``data_dir``."""
        return cls(
            *[
                read_table(spark, data_dir, n)
                for n in ("bookings", "agenda", "services")
            ]
        )

    @classmethod
    def from_locations(
        cls, spark: SparkSession, bookings: str, agenda: str, services: str
    ) -> AppointmentInputs:
        """Read each input from CSV, XLSX or Parquet on every call, raising on a schema mismatch."""
        return cls(
            read_report(spark, bookings, layouts.BOOKINGS),
            read_report(spark, agenda, layouts.AGENDA),
            read_report(spark, services, layouts.SERVICES),
        )

    @property
    def reports(self) -> dict[str, DataFrame]:
        return {"bookings": self.bookings, "agenda": self.agenda}

    def for_payer(self, payer: str | None) -> AppointmentInputs:
        """Filter both reports to the given payer.

        This is not equivalent to filtering the results: other payers' cancellations are excluded,
        so they no longer cause this payer's appointments to count as rebooked.
        """
        is_payer = F.col("payer") == F.lit(payer)
        return replace(
            self,
            bookings=self.bookings.filter(is_payer),
            agenda=self.agenda.filter(is_payer),
        )


def clean_report(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Convert empty strings to null and title-case categories, keeping only ``columns`` if given."""
    if columns is not None:
        df = df.selectExpr(*dict.fromkeys(columns))
    return clean_columns(df, df.columns)


def clean_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Clean ``columns`` as in :func:`clean_report`, leaving the other columns unchanged."""
    title_cased = {
        name: title_case(name, values)
        for name, values in CATEGORIES.items()
        if name in columns
    }
    return blank_to_null(df, _REPORT_COLUMNS.intersection(columns)).withColumns(
        title_cased
    )


def parse_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Parse day-first string columns as dates. Invalid values become null."""
    return df.withColumns({name: parse_day_first(name) for name in columns})


def with_wait_days(df: DataFrame) -> DataFrame:
    """Parse the booking and appointment dates, and add the number of days between them."""
    parsed_df = parse_dates(df, "booked_on", "appt_date")
    return parsed_df.withColumn("wait_days", wait_days("booked_on", "appt_date"))


def get_top_payer(bookings: DataFrame) -> str | None:
    """Return the payer with the most bookings, breaking ties by name in ascending order."""
    counts_df = bookings.filter("payer <> ''").groupBy("payer").count()
    top_row = counts_df.orderBy(F.desc("count"), "payer").first()
    return top_row.payer if top_row else None
