"""Pack many string columns into one to reduce the size of a shuffle or sort.

Spark stores an eight-byte slot per field and pads string values, which roughly doubles a row of
short strings and compresses poorly. A bundle uses one separator per field instead. It is lossless:
null is a lone escape character, and values in ambiguous rows are hex-encoded with an escape prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.expressions import ColumnOrName, as_column

BUNDLE_COLUMN = "_bundle"
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"


def with_bundle(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Pack the given string columns into a new ``BUNDLE_COLUMN`` column."""

    def needs_escaping(text: Column) -> Column:
        return (
            text.contains(_SEPARATOR)
            | text.startswith(_ESCAPE)
            | ~F.is_valid_utf8(text)
        )

    def hex_encode(text: Column) -> Column:
        return F.when(text != "", F.concat(F.lit(_ESCAPE), F.hex(text))).otherwise(text)

    values = [as_column(column) for column in columns]
    unescaped = F.concat_ws(
        _SEPARATOR, *(F.coalesce(value, F.lit(_ESCAPE)) for value in values)
    )
    escaped = F.array_join(
        F.transform(F.array(*values), hex_encode), _SEPARATOR, _ESCAPE
    )
    row_needs_escaping = F.greatest(F.lit(False), *map(needs_escaping, values))
    return df.withColumn(
        BUNDLE_COLUMN, F.when(row_needs_escaping, escaped).otherwise(unescaped)
    )


def unbundle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpack ``BUNDLE_COLUMN`` into the named columns and drop it."""

    def decode_field(text: Column) -> Column:
        decoded = F.unhex(F.substr(text, F.lit(2))).cast("string")
        return F.when(~text.startswith(_ESCAPE), text).when(text != _ESCAPE, decoded)

    unpacked = df.withColumn(
        BUNDLE_COLUMN, F.transform(F.split(BUNDLE_COLUMN, _SEPARATOR), decode_field)
    )
    return unpacked.withColumns(
        {name: F.get(BUNDLE_COLUMN, i) for i, name in enumerate(columns)}
    ).drop(BUNDLE_COLUMN)


def bundled_columns(bundles: pa.Array, width: int) -> list[pa.Array]:
    """Unpack an Arrow array of bundles into ``width`` columns, inside a Python worker."""
    fields = pc.split_pattern(bundles.cast(pa.string()), _SEPARATOR).flatten()
    fields = pc.if_else(pc.equal(fields, _ESCAPE), None, fields)
    is_escaped = pc.starts_with(fields, _ESCAPE).fill_null(False)
    if is_escaped.true_count:
        decoded = [
            bytes.fromhex(field[1:]).decode()
            for field in fields.filter(is_escaped).to_pylist()
        ]
        fields = pc.replace_with_mask(
            fields, is_escaped, pa.array(decoded, pa.string())
        )
    return [fields[index::width] for index in range(width)]
