"""Column expressions for parsing CSV: comma-delimited, LF or CRLF line endings, doubled quotes.

Spark's CSV reader takes a path rather than a column of file contents, and cannot detect truncation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import nullify_blank_elements

# Possessive quantifiers prevent backtracking, so matching runs in linear time. A quote opens a
# quoted field only as its first character, and a CR ends a field only when followed by an LF.
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?=\r?\n|\z)"
)


def decode(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any byte-order mark. Return null for invalid UTF-8."""
    text = F.try_validate_utf8(content.cast("string"))
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def is_blank(text: Column) -> Column:
    return text.rlike(r"\A(?:\r?\n)*+\z")


def is_well_formed(text: Column, width: Column | None = None) -> Column:
    """Check that all quotes are closed and, if given, that every record has ``width`` fields."""
    quantifier = F.lit("*") if width is None else F.format_string("{%d}", width - 1)
    prefix = rf"\A(?:\r?\n|(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})"
    suffix = r"+(?:\r?\n|\z))*+\z"
    return F.rlike(text, F.concat(F.lit(prefix), quantifier, F.lit(suffix)))


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def parse_fields(record: Column) -> Column:
    """Parse a well-formed record into its values. Empty values, quoted or not, become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    values = F.when(record.contains('"'), F.transform(raw_fields, _unquote))
    return nullify_blank_elements(values.otherwise(F.split(record, ",")))


def _unquote(field: Column) -> Column:
    stripped = F.substring(field, 2, F.length(field) - 2)
    quoted_text = F.regexp_extract(field, rf'\A"({_QUOTED_PATTERN})"', 1)
    trailing_text = F.substr(field, F.length(quoted_text) + 3)
    return (
        F.when(~field.startswith('"'), field)
        .when(~stripped.contains('"'), stripped)
        .otherwise(
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
        )
    )
