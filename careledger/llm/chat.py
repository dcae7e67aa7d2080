"""Chat formatting: render conversations as text segments with a loss mask.

A template defines the markers around each role's text, the roles included in the loss, and a state
machine of allowed role transitions. Turns are rendered row by row and never collected, so a
conversation may be of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.corpus import text_or_empty
from careledger.operators.joins import skew_left_join
from careledger.operators.sequences import (
    preceding_count,
    look_back,
    nulls_last,
    previous_row,
)
from careledger.operators.skew import find_hot_keys
from careledger.storage import ScratchSpace

_ESCAPE = "\\"


@dataclass(frozen=True)
class TurnOrder:
    """State machine of allowed role transitions, where the state is the previous turn's role."""

    first: tuple[str, ...] = ("system", "user")
    after: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``previous_role``, which is null for the first turn."""
        allowed = F.when(previous_role.isNull(), role.isin(*self.first))
        for from_role, next_roles in self.after.items():
            allowed = allowed.when(previous_role == from_role, role.isin(*next_roles))
        return allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that starts with ``begin`` and wraps each turn in its role's ``markers``.

    Roles not in ``markers`` are written by name, using the three markers in ``other``: before the
    name, before the text and after the text. Names and text are escaped by doubling backslashes and
    inserting a backslash after the first character of any marker, so content cannot inject a turn.
    """

    begin: str
    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closing: bool = False
    order: TurnOrder = field(default_factory=TurnOrder)

    def __post_init__(self):
        reserved_chars = {_ESCAPE, *(marker[:1] for marker in self.controls)}
        for marker in self.controls:
            if (
                len(marker) < 2
                or marker[0] == _ESCAPE
                or reserved_chars & set(marker[1:])
            ):
                raise ValueError(
                    f"the marker {marker!r} could not be told from escaped text"
                )

    @property
    def controls(self) -> list[str]:
        """All markers, sorted longest first."""
        role_markers = (marker for pair in self.markers.values() for marker in pair)
        return sorted(
            {self.begin, *role_markers, *self.other},
            key=lambda text: (-len(text), text),
        )

    @property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(?s)(?=\\|{self._any_control}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs. Chunks must not split markers."""
        role_by_opening = {opening: role for role, (opening, _) in self.markers.items()}
        closing_markers = {
            self.other[2],
            *(closing for _, closing in self.markers.values()),
        }
        marker_pattern, role, buffer = re.compile(f"({self._any_control})"), None, ""
        for chunk in chunks:
            *parts, remainder = marker_pattern.split(chunk)
            for text, marker in zip(parts[::2], parts[1::2]):
                text, buffer = self.unescape(buffer + text), ""
                if marker in closing_markers:
                    yield role, text
                role = text if marker == self.other[1] else role_by_opening.get(marker)
            buffer += remainder


INSTRUCT = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)
NAMED_ROLES = ChatTemplate(
    begin="<|begin|>",
    markers={},
    other=("<|role|>", "<|text|>", "<|end|>"),
    loss_on_closing=True,
)


def validate_turns(turns: DataFrame, order: TurnOrder) -> DataFrame:
    """Return each turn with its zero-based ``position`` and an ``in_order`` flag for its role.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and then text. Duplicate rows
    are separate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    df = turns.select("conv_id", "turn", role, text_or_empty().alias("text"))
    order_by = [*nulls_last("turn"), "role", "text"]
    if find_hot_keys(df, ["conv_id", "turn"]) is not None:
        # Splitting a hot key's duplicate rows requires row IDs that are stable across task retries.
        with_row_ids = df.withColumn("copy", F.monotonically_increasing_id())
        df = ScratchSpace(turns.sparkSession, "turns").materialise(with_row_ids)
        order_by.append("copy")
    with_previous_role = look_back(
        df, ["conv_id"], order_by, position=preceding_count(), last=previous_row("role")
    )
    in_order = order.allows(F.col("last.role"), F.col("role"))
    return with_previous_role.select(
        "conv_id", "position", "role", "text", in_order.alias("in_order")
    )


def format_segments(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Render each turn as three rows: opening marker, text and closing marker.

    The output columns are ``conv_id``, ``position``, ``part``, ``text``, ``loss`` and ``in_order``.
    Concatenating ``text`` by ``position`` and ``part`` gives the formatted conversation.
    Out-of-order turns are flagged but still formatted; :func:`filter_valid_conversations` drops
    their conversations. Empty text produces an empty segment, and empty input produces no rows.
    See :func:`validate_turns` for other edge cases.
    """
    role = F.col("role")
    opening = F.concat(
        F.lit(template.other[0]), template.escape(role), F.lit(template.other[1])
    )
    closing = F.lit(template.other[2])
    for name, markers in template.markers.items():
        opening = F.when(role == name, markers[0]).otherwise(opening)
        closing = F.when(role == name, markers[1]).otherwise(closing)
    begin = F.when(F.col("position") == 0, template.begin).otherwise("")
    is_loss_role = role.isin(*template.loss_roles)
    parts = [
        (F.concat(begin, opening), F.lit(False)),
        (template.escape(F.col("text")), is_loss_role),
        (closing, is_loss_role & F.lit(template.loss_on_closing)),
    ]
    segments = [
        F.struct(F.lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
        for part, (text, loss) in enumerate(parts)
    ]
    validated = validate_turns(turns, template.order)
    return validated.select(
        "conv_id", "position", F.inline(F.array(*segments)), "in_order"
    )


def filter_valid_conversations(segments: DataFrame) -> DataFrame:
    """Keep only segments from conversations in which every role transition is valid."""
    validity = segments.groupBy("conv_id").agg(F.bool_and("in_order").alias("valid"))
    with_validity = skew_left_join(
        segments, validity, ["conv_id"], row_id=["position"], nulls_match=True
    )
    return with_validity.filter("valid").drop("valid")
