"""DuckDB equivalents of the column functions, used in each job's reference SQL."""


def title(expr: str) -> str:
    runs = rf"regexp_extract_all(nullif({expr}, ''), '\p{{L}}+|\P{{L}}+')"
    return f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def key(expr: str) -> str:
    whitespace = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
    return f"regexp_replace(lower(nullif({expr}, '')), '^{whitespace}+|{whitespace}+$', '', 'g')"


def day(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}')
        AND {expr} NOT LIKE '%/0000'
        THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END"""


def minutes(expr: str) -> str:
    hour, minute, second = (
        f"TRY_CAST(split_part({expr}, ':', {n}) AS INT)" for n in (1, 2, 3)
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?:\d\d?:\d\d?')
        AND {hour} < 24 AND {minute} < 60 AND {second} < 60 THEN {hour} * 60 + {minute} END"""


def month(expr: str) -> str:
    return f"strftime({expr}, '%Y%m')"


def truncate_columns(*columns: str) -> str:
    """Build a ``REPLACE`` clause that truncates long values in the named columns."""
    template = "CASE WHEN length({0}) > 1000 THEN {0}[:1000] || '...[TRUNCADO]' ELSE {0} END AS {0}"
    return f"REPLACE ({', '.join(template.format(column) for column in columns)})"


def nullify_blanks(columns: tuple[str, ...]) -> str:
    """Build a select list that replaces empty strings with null in the named columns."""
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)
