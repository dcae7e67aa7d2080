"""Statistical tests of whether a token was drawn at random from its encoding's alphabet.

All tests are native Spark expressions. Each returns a p-value under the null hypothesis that the
token is random, so a small value suggests words, identifiers or a pattern.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order matters: a token gets the first encoding whose alphabet contains all its characters.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
TESTS = ("p_symbols", "p_classes", "p_runs", "p_serial")

# Error function approximation from Abramowitz and Stegun, formula 7.1.26, highest power first.
_ERFC_SCALE = 0.3275911
_ERFC_TERMS = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)
_LEVELS_PER_DECADE, _LEAST_P = 20, 1e-30


def _normal_tail(z_col: str) -> Column:
    """Return the standard normal upper-tail probability of the z-score in ``z_col``."""
    x = F.abs(z_col) / 2**0.5
    t = 1 / (1 + _ERFC_SCALE * x)
    tail = (
        reduce(lambda acc, coeff: (acc + coeff) * t, _ERFC_TERMS, 0) * F.exp(-x * x) / 2
    )
    return F.when(F.col(z_col) >= 0, tail).otherwise(1 - tail)


def _chi_squared_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _z_scores() -> dict[str, Column]:
    """Return each test's statistic as a z-score under the null hypothesis of a random token."""
    token = F.col("token")
    alphabet = F.col("alphabet")
    centred = F.col("centred")
    length = F.length(token)
    alphabet_size = F.length(alphabet)

    def chi_squared_term(observed: Column, num_symbols: Column) -> Column:
        expected = length / alphabet_size * num_symbols
        return F.zeroifnull(F.try_divide((observed - expected) ** 2, expected))

    def sum_adjacent_pairs(pair_fn) -> Column:
        return _array_sum(
            F.zip_with(*(F.slice(centred, n, length - 1) for n in (1, 2)), pair_fn)
        )

    symbol_terms = F.transform(
        F.split(alphabet, ""),
        lambda c: chi_squared_term(length - F.length(F.replace(token, c)), F.lit(1)),
    )
    # Per-symbol counts are sparse for short tokens, so also test uniformity by character class.
    char_classes = [
        F.lit(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")
    ]
    class_statistic = sum(
        chi_squared_term(F.regexp_count(token, c), F.regexp_count(alphabet, c))
        for c in char_classes
    )
    class_count = sum(F.regexp_like(alphabet, c).cast("int") for c in char_classes)
    sign_changes = sum_adjacent_pairs(lambda a, b: (a * b < 0).cast("int"))
    covariance = sum_adjacent_pairs(lambda a, b: a * b)
    return {
        "p_symbols": _chi_squared_score(_array_sum(symbol_terms), alphabet_size - 1),
        "p_classes": _chi_squared_score(class_statistic, class_count - 1),
        "p_runs": F.abs(2 * sign_changes - (length - 1)) / F.sqrt(length - 1),
        "p_serial": F.abs(covariance)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / F.sqrt(length - 1),
    }


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, per-test p-values and a combined ``p_value`` for each ``token``.

    Runs chi-squared uniformity tests on symbols and on character classes, a runs test around the
    alphabet's midpoint, and a serial correlation test. ``p_value`` uses the Bonferroni correction,
    which is valid even though the tests are not independent. All added columns are null if the
    token has fewer than two characters or matches no encoding.
    """
    encoding = alphabet = F.lit(None).cast("string")
    for name, symbols in reversed(ALPHABETS.items()):
        matches_alphabet = F.col("token").rlike(rf"\A[\Q{symbols}\E]{{2,}}\z")
        encoding = F.when(matches_alphabet, name).otherwise(encoding)
        alphabet = F.when(F.col("encoding") == name, symbols).otherwise(alphabet)
    centred_sql = "transform(split(token, ''), c -> instr(alphabet, c) - (length(alphabet) + 1) / 2)"
    has_encoding = F.isnotnull("encoding")
    num_tails = dict(zip(TESTS, (1, 1, 2, 2)))
    return (
        tokens.withColumn("encoding", encoding)
        .withColumn("alphabet", alphabet)
        .withColumn("centred", F.expr(centred_sql))
        .withColumns(
            {test: F.when(has_encoding, score) for test, score in _z_scores().items()}
        )
        .withColumns({test: num_tails[test] * _normal_tail(test) for test in TESTS})
        .withColumn(
            "p_value",
            F.when(has_encoding, F.least(len(TESTS) * F.least(*TESTS), F.lit(1.0))),
        )
        .drop("alphabet", "centred")
    )


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep rows for which the Benjamini-Hochberg procedure does not reject randomness.

    ``scored_tokens`` must have ``encoding``, ``length``, ``p_value`` and a ``fingerprint`` used to
    count duplicate tokens once. At most about ``false_discovery_rate`` of the rejected tokens are
    actually random. Statistical power depends on length, so each combination of encoding and log2
    length bucket is a test family with its own threshold. P-values are ranked in log-scale bins to
    avoid a global sort, and at most 32 thresholds per encoding are broadcast.
    """
    family_cols = ["encoding", "length_class"]
    p_value_bin = F.floor(
        -_LEVELS_PER_DECADE * F.log10(F.greatest("p_value", F.lit(_LEAST_P)))
    )
    binned = scored_tokens.filter("p_value IS NOT NULL").withColumns(
        {"length_class": F.floor(F.log2("length")), "level": p_value_bin}
    )
    counts = binned.groupBy(*family_cols, "level").agg(
        F.count_distinct("fingerprint").alias("tokens")
    )
    family_window = Window.partitionBy(*family_cols)
    rank_fraction = F.sum("tokens").over(
        family_window.orderBy(F.desc("level"))
    ) / F.sum("tokens").over(family_window)
    is_significant = (
        10 ** (-F.col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * rank_fraction
    )
    thresholds = (
        counts.select(
            *family_cols, F.when(is_significant, F.col("level")).alias("level")
        )
        .groupBy(*family_cols)
        .agg(F.min("level").alias("rejected_from"))
    )
    with_thresholds = binned.join(F.broadcast(thresholds), family_cols)
    return with_thresholds.filter(
        "rejected_from IS NULL OR level < rejected_from"
    ).select(*scored_tokens.columns)
