"""Extract a date window, a year or a snapshot from a file-based table or a database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from careledger.functions.calendar import REPORTING_ZONE
from careledger.functions.dates import day_first_variants, parse_day_first
from careledger.functions.expressions import quoted

ONE_DAY = dt.timedelta(days=1)
# Filters on string dates are pushed down as an IN list of each date's format variants. Longer
# windows prune too few rows to justify the list, so they are filtered after the read instead.
_MAX_LISTED_DAYS = 3660
# Some databases limit an IN list to 1,000 values.
_DAYS_PER_LIST = 250


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds credentials and other Spark reader options."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def properties(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Read the result of a SQL query over a single connection."""
        reader = spark.read.format("jdbc").options(**self.properties)
        return reader.options(url=self.url, query=statement).load()


@dataclass(frozen=True)
class DatabaseTable:
    """A table or view, read over up to ``connections`` parallel connections.

    Reads are range-partitioned on the numeric ``split_column`` if one is set. Otherwise, window
    reads are partitioned by date and full reads by the table's first integer column.
    """

    database: Database
    table: str
    split_column: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table. Spark pushes later filters down to each partition's query."""
        table_df = self._scan(spark)
        integer_columns = (
            field.name
            for field in table_df.schema
            if isinstance(field.dataType, IntegralType)
        )
        partition_column = self.split_column or next(integer_columns, None)
        if partition_column is None:
            return table_df
        bounds = f"MIN({_quote_identifier(partition_column)}) AS low, MAX({_quote_identifier(partition_column)}) AS high"
        low, high = self.database.query(
            spark, f"SELECT {bounds} FROM {self.table}"
        ).first()
        return self._scan(
            spark, partition_column, int(low or 0), int(high or 0), self.connections
        )

    def read_window(
        self,
        spark: SparkSession,
        date_column: str,
        start_date: dt.date,
        end_date: dt.date,
    ) -> DataFrame:
        """Read a superset of the window's rows in parallel. The caller must apply the filter."""
        if self.split_column:
            return self.read(spark)
        date_field = self._scan(spark).select(quoted(date_column)).schema[0]
        predicates = build_partition_predicates(
            date_field.name, date_field.dataType, start_date, end_date, self.connections
        )
        return (
            self._scan(spark, predicates=predicates) if predicates else self.read(spark)
        )

    def _scan(
        self, spark: SparkSession, *partition_args, predicates: list[str] | None = None
    ) -> DataFrame:
        url = self.database.url
        properties = self.database.properties
        return spark.read.jdbc(
            url,
            self.table,
            *partition_args,
            predicates=predicates,
            properties=properties,
        )


def build_partition_predicates(
    column: str,
    data_type: DataType,
    start_date: dt.date,
    end_date: dt.date,
    num_partitions: int,
) -> list[str] | None:
    """Split a window into about ``num_partitions`` SQL predicates. Return None if not possible."""
    identifier = _quote_identifier(column)
    if end_date < start_date:
        return ["1 = 0"]
    if isinstance(data_type, StringType):
        literals = _build_date_literals(start_date, end_date)
        batch_size = literals and min(
            -(-len(literals) // num_partitions), _DAYS_PER_LIST
        )
        return literals and [
            f"{identifier} IN ({', '.join(batch)})"
            for batch in batched(literals, batch_size)
        ]
    if isinstance(data_type, NumericType):
        years = _years_starting_in_window(start_date, end_date)
        bounds = sorted(
            {
                years.start + len(years) * i // num_partitions
                for i in range(num_partitions + 1)
            }
        )
        return [
            f"{identifier} >= {a} AND {identifier} < {b}" for a, b in pairwise(bounds)
        ] or ["1 = 0"]
    start = dt.datetime.combine(start_date, dt.time())
    span = end_date - start_date + ONE_DAY
    timestamps = [
        (start + span * i / num_partitions).isoformat(" ", "seconds")
        for i in range(num_partitions)
    ]
    bounds = sorted(
        {
            f"{{d '{ts[:10]}'}}" if data_type == DateType() else f"{{ts '{ts}'}}"
            for ts in timestamps
        }
    )
    # The outer partitions are unbounded, so no rows are lost if the database's time zone differs.
    lower = [
        f"{identifier} IS NOT NULL",
        *(f"{identifier} >= {bound}" for bound in bounds[1:]),
    ]
    upper = [*(f" AND {identifier} < {bound}" for bound in bounds[1:]), ""]
    return [low + high for low, high in zip(lower, upper)]


def _years_starting_in_window(start_date: dt.date, end_date: dt.date) -> range:
    """Return the years whose 1 January falls within the window."""
    return range(
        start_date.year + (start_date > dt.date(start_date.year, 1, 1)),
        end_date.year + 1,
    )


def _build_date_literals(start_date: dt.date, end_date: dt.date) -> list[str] | None:
    """Return each date's format variants as SQL literals, or None if the window is too long."""
    ordinals = range(start_date.toordinal(), end_date.toordinal() + 1)
    if len(ordinals) > _MAX_LISTED_DAYS:
        return None
    variants_per_day = (
        day_first_variants(dt.date.fromordinal(ordinal)) for ordinal in ordinals
    )
    return [", ".join(map(_quote_literal, variants)) for variants in variants_per_day]


# A DataFrame, a database table, or the location of a Parquet table.
Source = DataFrame | DatabaseTable | str

# Called with the session, a routine's name and its string arguments; returns its result set.
Procedures = Callable[..., DataFrame]


def extract_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Read a full snapshot of the source's current state."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, DatabaseTable):
        return source.read(spark)
    return spark.read.parquet(str(source))


def event_day(df: DataFrame, date_column: str) -> Column:
    """Convert a date, timestamp or day-first string to a local date. A year maps to 1 January."""
    column = F.col(quoted(date_column))
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, StringType):
        return parse_day_first(column)
    if isinstance(data_type, NumericType):
        return F.when(column.between(1, 9999), F.make_date(column, F.lit(1), F.lit(1)))
    if isinstance(data_type, TimestampType):
        return F.convert_timezone(None, F.lit(REPORTING_ZONE), column).cast("date")
    return column.cast("date")


def is_in_date_range(
    df: DataFrame, date_column: str, start_date: dt.date, end_date: dt.date
) -> Column:
    """Check that :func:`event_day` is within the window, in a form suited to predicate pushdown."""
    column = F.col(quoted(date_column))
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, StringType) and (
        literals := _build_date_literals(start_date, end_date)
    ):
        return F.expr(f"{quoted(date_column)} IN ({', '.join(literals)})")
    if isinstance(data_type, (StringType, DateType)):
        return event_day(df, date_column).between(start_date, end_date)
    if isinstance(data_type, NumericType):
        years = _years_starting_in_window(start_date, end_date)
        return column.between(years.start, years.stop - 1)
    # Casting to TIMESTAMP_NTZ ignores the time zone, so one format works for both timestamp types.
    start, stop = (
        F.concat(day.cast("string"), F.lit(f" 00:00:00 {REPORTING_ZONE}")).cast(
            data_type
        )
        for day in (F.lit(start_date.isoformat()), F.date_add(F.lit(end_date), 1))
    )
    return (column >= start) & (column < stop)


def extract_window(
    spark: SparkSession,
    source: Source,
    date_column: str,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Extract the rows in an inclusive date window. Adjacent windows have no gaps or overlap."""
    if isinstance(source, DatabaseTable):
        source = source.read_window(spark, date_column, start_date, end_date)
    df = extract_snapshot(spark, source)
    return df.filter(is_in_date_range(df, date_column, start_date, end_date))


def extract_year(
    spark: SparkSession, source: Source, year_column: str, year: int
) -> DataFrame:
    """Extract the rows for one year, filtering on a year or date column."""
    return extract_window(
        spark, source, year_column, dt.date(year, 1, 1), dt.date(year, 12, 31)
    )


def spark_procedures(spark: SparkSession, name: str, *arguments: str) -> DataFrame:
    """Call a SQL table function in the session catalog, which Spark runs in parallel."""
    routine = ".".join(map(quoted, name.split(".")))
    placeholders = ", ".join("?" * len(arguments))
    return spark.sql(f"SELECT * FROM {routine}({placeholders})", args=list(arguments))


@dataclass(frozen=True)
class DatabaseProcedures:
    """Call stored routines in a database, using one connection per call.

    Spark requires a query rather than a bare ``EXEC``, so ``template`` defines how to select from
    a routine. Its placeholders are the routine's quoted ``name``, its ``arguments`` as SQL
    literals, and ``call``, the full ``EXEC`` statement as a SQL literal. Typical templates:

    - ``SELECT * FROM {name}({arguments})`` for a table-valued function
    - ``SELECT * FROM OPENQUERY(loopback, {call})`` for a procedure behind a linked server
    """

    database: Database
    template: str = "SELECT * FROM {name}({arguments})"

    def statement(self, name: str, *arguments: str) -> str:
        """Build the SQL that calls a routine with the given arguments."""
        routine = ".".join(map(_quote_identifier, name.split(".")))
        arguments_sql = ", ".join(map(_quote_literal, arguments))
        call = _quote_literal(f"EXEC {routine} {arguments_sql}".rstrip())
        return self.template.format(name=routine, arguments=arguments_sql, call=call)

    def __call__(self, spark: SparkSession, name: str, *arguments: str) -> DataFrame:
        return self.database.query(spark, self.statement(name, *arguments))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
