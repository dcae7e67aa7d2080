"""Text cleaning and normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.expressions import ColumnOrName, as_column

# Published extracts truncate longer strings to this many characters and append the marker.
TEXT_LIMIT = 1000
TRUNCATION_MARKER = "...[TRUNCADO]"

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def title_case(column: ColumnOrName, expected: Sequence[str] = ()) -> Column:
    """Capitalise each run of letters without trimming, e.g. ``NO-ASISTIO`` to ``No-Asistio``.

    ``initcap`` only splits words on spaces, so each run is temporarily padded with spaces. Values
    that match an ``expected`` result case-insensitively use a map lookup instead.
    """
    padded = F.regexp_replace(column, r"\p{L}+", " $0 ")
    title_cased = F.regexp_replace(F.initcap(padded), r" (\p{L}[^ ]*) ", "$1")
    if not expected:
        return title_cased
    lookup = F.map_from_arrays(
        F.lit([text.lower() for text in expected]), F.lit(list(expected))
    )
    return F.coalesce(F.try_element_at(lookup, F.lower(column)), title_cased)


def normalise_key(column: ColumnOrName) -> Column:
    """Lowercase a lookup key and trim whitespace, including tabs and non-breaking spaces."""
    return F.btrim(F.lower(column), F.lit(_WHITE_SPACE))


def nullify_blank_elements(column: ColumnOrName) -> Column:
    """Replace empty strings in an array with null."""
    return F.transform(column, lambda text: F.when(text != "", text))


def cut_text(
    column: ColumnOrName, limit: int = TEXT_LIMIT, marker: str = TRUNCATION_MARKER
) -> Column:
    """Truncate strings longer than ``limit`` code points and append the marker."""
    text = as_column(column)
    truncated = F.concat(F.substring(text, 1, limit), F.lit(marker))
    return F.when(F.length(text) > limit, truncated).otherwise(text)


def download_url(column: ColumnOrName) -> Column:
    """Convert a sharing link to a direct download URL by replacing its query string."""
    return F.concat(F.substring_index(column, "?", 1), F.lit("?download=1"))
