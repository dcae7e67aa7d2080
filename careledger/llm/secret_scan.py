"""Secret detection using regexes for known formats and randomness tests for other tokens.

Uses only built-in Spark functions. Secret values are never shuffled or stored, only their offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm import corpus, randomness
from careledger.operators.skew import repartition_to_cores
from careledger.storage import ScratchSpace

RANDOM = "random"
_BLOCK_LENGTH = 4096
_WORD_OR_NUMBER = r"^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"


@dataclass(frozen=True)
class Rule:
    """A regex detection rule that reports the full match.

    A match whose capture ``group`` is shorter than ``min_length`` is consumed but not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


KNOWN_SECRET_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = KNOWN_SECRET_RULES,
    *,
    min_token_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``, sorted by start and then rule order.

    A span has ``start`` and ``end`` (code points, end exclusive) and a ``kind``. Each rule
    independently finds leftmost, non-overlapping matches. A span covers the full match, so an
    assignment's span starts at the keyword. Any other token of at least ``min_token_length``
    characters, except a plain word or number, is checked by the tests in ``randomness``. Tokens
    that pass are reported as kind ``random``, with ``encoding`` and ``p_value``.

    Null or empty text has no spans. Rows with the same id are treated as one document, rows with a
    null id are dropped, other columns are ignored and empty input returns no rows (see ``corpus``).
    """
    texts = corpus.select_texts(docs)
    all_rules = [*rules, _generic_token_rule(min_token_length)]
    span_struct = F.struct("start", "rule", "end", "kind", "encoding", "p_value")
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(span_struct)), lambda span: span.dropFields("rule")
    )
    with ScratchSpace(docs.sparkSession, "secret-scan") as scratch:
        matches = scratch.materialise(
            _locate_matches(repartition_to_cores(texts), all_rules)
        )
        random_tokens = randomness.filter_random_tokens(matches, false_discovery_rate)
        secrets = matches.filter(F.col("kind") != RANDOM).unionByName(random_tokens)
        spans_by_doc = secrets.groupBy("doc_id").agg(sorted_spans.alias("spans"))
        spans_by_doc = ScratchSpace(docs.sparkSession, "secrets").materialise(
            spans_by_doc
        )
    all_docs = corpus.left_join_findings(texts.select("doc_id"), spans_by_doc)
    return all_docs.withColumn("spans", F.coalesce("spans", F.array()))


def _generic_token_rule(min_length: int) -> Rule:
    """Build a rule that matches maximal runs of token characters.

    Very long runs are tested in blocks, with any short remainder appended to the last block.
    """
    char_class = "[A-Za-z0-9+/_-]"
    block = f"{char_class}{{{min_length},{max(min_length, _BLOCK_LENGTH)}}}+"
    remainder = f"{char_class}{{0,{min_length - 1}}}+(?!{char_class})"
    return Rule(RANDOM, rf"(?:(?<!{char_class})|\G){block}(?:{remainder})?")


def _extract_matches(rule_index: int, rule: Rule) -> Column:
    """Return a rule's matches, each with its secret and end offset relative to the previous end."""

    def build_match_struct(preceding_text: Column, match: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            (F.length(preceding_text) + F.length(match)).alias("advance"),
            F.when(F.length(value) >= rule.min_length, match).alias("secret"),
        )

    matches = F.col(f"matches_{rule_index}")
    preceding_texts = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(preceding_texts, matches, build_match_struct)
    ).otherwise(F.array())


def _locate_matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match with its offsets and, for candidate tokens, randomness results."""
    with_matches = texts.withColumns(
        {
            f"matches_{rule_index}": F.regexp_extract_all(
                "text", F.lit(rule.pattern), 0
            )
            for rule_index, rule in enumerate(rules)
        }
    )
    exploded = F.posexplode(
        F.concat(
            *(_extract_matches(*indexed_rule) for indexed_rule in enumerate(rules))
        )
    )
    matches = with_matches.select("doc_id", exploded).select("doc_id", "pos", "col.*")
    is_candidate = (F.col("kind") == RANDOM) & ~F.col("secret").rlike(_WORD_OR_NUMBER)
    scored = randomness.with_randomness_tests(
        matches.withColumn("token", F.when(is_candidate, F.col("secret")))
    )
    match_window = Window.partitionBy("doc_id", "rule").orderBy("pos")
    return (
        scored.withColumns(
            {"length": F.length("secret"), "fingerprint": F.xxhash64("token")}
        )
        .drop("secret", "token", *randomness.TESTS)
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("length IS NOT NULL")
        .drop("pos", "advance")
    )
