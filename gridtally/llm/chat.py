"""Formatting conversations for fine-tuning, from a declarative template.

The template holds the markers around a turn, the roles that are trained on, and a finite-state
machine over roles that says which orders of turns are valid. All of it is compiled to built-in
expressions.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text is empty. Rows
are ordered by turn, nulls last, then by role and text. Repeated rows are all kept, and the rows
with a null ``conv_id`` form one conversation. An empty table gives an empty result.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.text import null_to_empty

START, REJECTED = "start", "rejected"
TURNS_PER_CHUNK = 4096

# For each state, the roles that may speak next and the state that follows.
ROLE_TRANSITIONS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``turn_start role role_end text turn_end separator``.

    Inside roles and texts, ``escape`` and each control string are written as ``escape``, a number
    and a semicolon. The loss covers the texts of ``trained_roles``, and with ``train_on_end`` their
    end markers, which teaches a model to stop.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "␛"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ROLE_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "The escape must be one character, and no digit or semicolon."
            )
        for one, other in product(self.role_controls, repeat=2):
            overlaps = any(other.startswith(one[cut:]) for cut in range(1, len(one)))
            if overlaps or (one != other and one in other):
                raise ValueError(
                    f"{one!r} overlaps {other!r}, so turns could not be read back."
                )
            if self.escape in one or one[:1] in "0123456789;":
                raise ValueError(f"Escaping could itself spell {one!r}.")

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that no text may spell."""
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def role_controls(self) -> tuple[str, ...]:
        """The strings that no role may spell."""
        return *self.controls, self.role_end

    @property
    def states(self) -> list[str]:
        """All states, the rejecting one first and the starting one second."""
        following = chain.from_iterable(
            moves.values() for moves in self.transitions.values()
        )
        return list(dict.fromkeys([REJECTED, START, *self.transitions, *following]))

    def _codes(self, controls: Sequence[str]) -> list[tuple[Column, Column]]:
        strings = enumerate([self.escape, *controls])
        return [
            (F.lit(string), F.lit(f"{self.escape}{code};")) for code, string in strings
        ]

    def escaped(self, text: Column, controls: Sequence[str]) -> Column:
        """The text with none of ``controls`` in it."""
        for string, code in self._codes(controls):
            text = F.replace(text, string, code)
        return text

    def unescaped(self, text: Column) -> Column:
        """The role or text that was escaped."""
        for string, code in reversed(self._codes(self.role_controls)):
            text = F.replace(text, code, string)
        return text


def _validation_state(state: Column, bad_turn: Column | None = None) -> Column:
    """Where the machine stands: its state's number, and the turn that it rejected, if any."""
    bad_turn = F.lit(None) if bad_turn is None else bad_turn
    return F.struct(state.alias("state"), bad_turn.cast("long").alias("bad_turn"))


def validate_turn_order(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Run the machine over each conversation: ``valid``, ``final_state`` and ``first_bad_turn``.

    An unknown role is rejected, and so is a turn number that is null or used twice. Each stretch of
    turn numbers is run from every state at once, and only those outcomes are chained per
    conversation, so a huge conversation is spread over tasks. No text is read.
    """
    states = template.states
    roles = sorted({role for moves in template.transitions.values() for role in moves})
    table = F.lit(
        [
            states.index(template.transitions.get(state, {}).get(role, REJECTED))
            for state in states
            for role in [None, *roles]
        ]
    )

    def step(run: Column, turn: Column) -> Column:
        state = F.get(table, run.state * (len(roles) + 1) + turn.role)
        return F.when(run.state == 0, run).otherwise(
            _validation_state(state, F.when(state == 0, turn.turn))
        )

    def chained(run: Column, later: Column) -> Column:
        return F.when(run.state == 0, run).otherwise(F.get(later.outcomes, run.state))

    role = F.max(F.array_position(F.lit(roles), null_to_empty("role"))).cast("int")
    numbered = turns.groupBy("conv_id", "turn").agg(
        F.when(F.count("turn") == 1, role).otherwise(0).alias("role")
    )
    stretches = numbered.groupBy(
        "conv_id", F.floor(F.col("turn") / stretch).alias("stretch")
    ).agg(F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("turns"))
    outcomes = F.transform(
        F.lit(list(range(len(states)))),
        lambda state: F.aggregate("turns", _validation_state(state), step),
    )
    in_order = F.struct(
        F.col("stretch").isNull(), "stretch", outcomes.alias("outcomes")
    )
    run = F.aggregate(
        F.sort_array(F.collect_list(in_order)), _validation_state(F.lit(1)), chained
    )
    final_state = F.get(F.lit(states), F.col("run.state"))
    return (
        stretches.groupBy("conv_id")
        .agg(run.alias("run"))
        .select(
            "conv_id",
            final_state.isin(*template.final_states).alias("valid"),
            final_state.alias("final_state"),
            F.col("run.bad_turn").alias("first_bad_turn"),
        )
    )


def build_turn_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """``conv_id``, ``turn`` and the ``segments`` of each turn, as ``text`` with a ``loss`` flag.

    This needs no shuffle, and suits conversations of any length.
    """
    role = null_to_empty("role")
    trained = role.isin(*template.trained_roles)
    header = F.concat(
        F.lit(template.turn_start),
        template.escaped(role, template.role_controls),
        F.lit(template.role_end),
    )
    segments = [
        (header, F.lit(False)),
        (template.escaped(null_to_empty("text"), template.controls), trained),
        (F.lit(template.turn_end), trained & F.lit(template.train_on_end)),
        (F.lit(template.separator), F.lit(False)),
    ]
    segments = [
        F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments
    ]
    return turns.select("conv_id", "turn", F.array(*segments).alias("segments"))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per conversation: ``segments``, their joined ``text``, and ``check_turn_order``.

    Invalid conversations are formatted too, for the caller to drop or repair. Texts are shuffled
    once and never cut, so a conversation has to fit a row; ``turn_segments`` has no such limit.
    """
    in_order = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", "segments"))
    )
    # Null ids match inside a struct, and the join can then reuse the grouping's partitions.
    conversation = F.struct("conv_id").alias("conversation")
    return (
        build_turn_segments(turns, template)
        .groupBy(conversation)
        .agg(F.flatten(in_order.segments).alias("segments"))
        .join(
            validate_turn_order(turns, template).select(conversation, "*"),
            "conversation",
        )
        .select(
            "conv_id",
            F.concat_ws("", "segments.text").alias("text"),
            "segments",
            "valid",
            "final_state",
            "first_bad_turn",
        )
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read a formatted conversation back into an array of the original ``role`` and ``text``."""

    def parsed(turn: Column) -> Column:
        inside = F.substring_index(turn, template.turn_end, 1)
        parts = F.split(inside, re.escape(template.role_end), 2)
        role, content = (template.unescaped(F.get(parts, part)) for part in (0, 1))
        return F.struct(role.alias("role"), content.alias("text"))

    turns = F.split(text, re.escape(template.turn_start))
    return F.transform(F.filter(turns, lambda _, position: position > 0), parsed)


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return template.unescaped(
        F.concat_ws("", F.filter(segments, lambda one: one.loss).text)
    )
