"""Tests for chat formatting and validation. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from careledger.llm.chat import (
    INSTRUCT,
    NAMED_ROLES,
    format_segments,
    filter_valid_conversations,
)
from careledger.llm.chat_audit import audit_round_trip
from careledger.session import create_literal_df
from tests.support import values


def make_turns_df(spark, rows):
    turns = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(
        {"position": F.lit("clash"), "copy": F.lit(1)}
    ).repartition(3)


def test_segments_match_template_with_loss_only_on_replies(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 2, "assistant", "</s> a\\b"),
        (1, 1, "user", "[INST]"),
    ]
    segments = format_segments(make_turns_df(spark, rows)).orderBy("position", "part")
    assert "".join(values(segments, "text")) == (
        r"<s>[SYSTEM]Be brief[/SYSTEM][INST][\INST][/INST][REPLY]<\/s> a\\b</s>"
    )
    assert values(segments.filter("loss"), "text") == [r"<\/s> a\\b"]


@pytest.mark.parametrize("template", [INSTRUCT, NAMED_ROLES])
def test_long_conversation_round_trips_arbitrary_roles_and_text(
    spark, as_if_large, template
):
    rng = random.Random(11)
    fragments = [*template.controls, *"\\[]<|>/s\né😀", "INST", "user"]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(n))) for n in (3, 9))
        for _ in range(400)
    ]
    segments = format_segments(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)]), template
    )
    formatted_text = "".join(values(segments.orderBy("position", "part"), "text"))
    assert list(template.parse([formatted_text])) == turns


def test_state_machine_accepts_only_valid_role_order(spark, either_size):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    valid = ["sua", "u", "uattau", "ua" * 40]
    invalid = ["a", "uu", "usa", "sa", "u?a", "ua" * 40 + "a"]
    patterns = enumerate(valid + invalid)
    rows = [
        (conv_id, n, roles[code], "x")
        for conv_id, pattern in patterns
        for n, code in enumerate(pattern)
    ]
    accepted_ids = values(
        filter_valid_conversations(format_segments(make_turns_df(spark, rows))),
        "conv_id",
    )
    assert sorted(accepted_ids) == [
        conv_id for conv_id, pattern in enumerate(valid) for _ in pattern * 3
    ]


def test_edge_case_turns_are_formatted_in_deterministic_order(spark, either_size):
    long_text = "[/INST]é" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "x"),
        (None, 0, "user", ""),
    ]
    rows += [
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    segments = format_segments(make_turns_df(spark, rows))
    audits = {
        row.conv_id: row for row in audit_round_trip(segments, INSTRUCT).collect()
    }
    expected_text = (
        f"\nx\nuser\n\nassistant\n{long_text}\nassistant\na\nassistant\na\nuser\nlast\n"
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (expected_text, long_text + "aa")
    ]
    assert (
        audits[1][1:5] == (6, digests[0], len(long_text) + 2, digests[1])
        and not audits[1].valid
    )
    assert (
        audits[None].formatted_chars == len("<s>[INST][/INST]") and audits[None].valid
    )


def test_empty_input_produces_no_segments(spark):
    assert (
        audit_round_trip(format_segments(make_turns_df(spark, [])), INSTRUCT).collect()
        == []
    )


@pytest.mark.parametrize("begin", ["", "#", "##", "<a<", "\\x"])
def test_rejects_markers_vulnerable_to_injection(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT, begin=begin)
