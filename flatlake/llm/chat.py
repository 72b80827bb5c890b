"""Format conversations as training segments with loss flags, using a chat template and only Spark built-ins."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import with_expensive_column
from flatlake.llm.workspace import materialize, salted_join
from flatlake.operators.ordering import sort_in_ranges

# Conversations over the turn or byte limit are formatted in parts, so no single task has to hold one in memory.
WHOLE_TURNS = 100_000
WHOLE_BYTES = 32 * 2**20
TURNS_PER_PART = 256


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine that validates role order. A role with no transition from the current state is invalid."""

    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: Sequence[str]

    def states(self) -> list[str]:
        """Return the start state and all transition targets, sorted."""
        return sorted(
            {
                self.start,
                *(
                    state
                    for targets in self.transitions.values()
                    for state in targets.values()
                ),
            }
        )


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
ALTERNATING_ROLES = RoleStateMachine(
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    accepting=("answered",),
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, the role label, ``separator``, the text and ``turn_end``.

    Within the text, ``escape`` is encoded as ``escape`` followed by ``e``, and the nth entry of ``controls`` as
    ``escape`` followed by the digit n. This prevents turn injection and is fully reversible. A role with no label is
    rendered as ``escape``, ``r`` and the escaped role name.
    """

    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )
    turn_start: str = "### "
    separator: str = ": "
    turn_end: str = "</turn>\n"
    controls: Sequence[str] = ("###", "</turn>")
    escape: str = "\\"
    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False
    order: RoleStateMachine = ALTERNATING_ROLES

    def __post_init__(self) -> None:
        reserved = [*self.controls, self.separator]
        if len(self.escape) != 1 or self.escape.isalnum() or len(reserved) > 10:
            raise ValueError(
                "A template takes one escape sign and at most nine control strings."
            )
        if any(
            not string or string[0].isalnum() or self.escape in string
            for string in reserved
        ):
            raise ValueError(
                "Control strings and the separator must begin with a sign and not hold the escape."
            )
        if not any(
            self.turn_end.startswith(control) and not _has_self_overlap(control)
            for control in self.controls
        ):
            raise ValueError(
                "The end of a turn must begin with a control string that cannot overlap itself."
            )
        labels = list(self.labels.values())
        has_ambiguous_label = any(
            self.separator in label or self.escape in label for label in labels
        )
        if (
            has_ambiguous_label
            or len(set(labels)) < len(labels)
            or _has_self_overlap(self.separator)
        ):
            raise ValueError(
                "Labels must differ, and the separator must show where they end."
            )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as conversations and validate their role order.

    The result has ``conv_id``, ``part``, ``segments`` (three per turn, each with a ``text`` and a ``loss`` flag),
    ``is_valid`` and ``first_violation`` (the zero-based index of the first out-of-order turn, or null). Each
    conversation produces one row, except that oversized ones span several rows. Read those in ``part`` order; each
    carries the validation result for the whole conversation. Invalid conversations are still formatted.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept. Null texts
    and roles become empty strings, and an empty role is out of order. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    template = template or ChatTemplate()
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role, text)
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(F.struct("conv_id").alias("key"), turn.alias("turn"))
    oversized_keys_df = materialize(
        keyed_df.groupBy("key")
        .agg(
            F.count("*").alias("n_turns"),
            F.sum(F.octet_length("turn.text")).alias("n_bytes"),
        )
        .filter((F.col("n_turns") > WHOLE_TURNS) | (F.col("n_bytes") > WHOLE_BYTES))
        .select("key"),
        "huge-conversations",
    )
    if oversized_keys_df.isEmpty():
        parts_df = _validate_whole(keyed_df, template.order)
    else:
        regular_df, oversized_df = (
            salted_join(keyed_df, oversized_keys_df, ["key"], "turn", how)
            for how in ("left_anti", "left_semi")
        )
        parts_df = _validate_whole(regular_df, template.order).unionByName(
            _validate_in_parts(oversized_df, template.order)
        )
    return parts_df.select(
        "conv_id",
        "part",
        F.flatten(
            F.transform("turns", lambda turn: _build_segments(turn, template))
        ).alias("segments"),
        F.coalesce(
            F.col("run.state").isin(*template.order.accepting), F.lit(False)
        ).alias("is_valid"),
        F.when(F.col("run.state").isNull(), F.col("run.n_accepted")).alias(
            "first_violation"
        ),
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Add the full ``formatted`` text, the ``turns`` parsed from it, and the unescaped ``loss_text``."""
    template = template or ChatTemplate()
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    unescaped_texts = F.transform(
        loss_texts, lambda text: _unescape(text, template.controls, template.escape)
    )
    texts_df = formatted.withColumns(
        {
            "formatted": F.array_join("segments.text", ""),
            "loss_text": F.array_join(unescaped_texts, ""),
        }
    )
    raw_turns = F.filter(
        F.split("formatted", re.escape(template.turn_end)), lambda turn: turn != ""
    )
    return with_expensive_column(
        texts_df,
        "turns",
        F.transform(raw_turns, lambda turn: _parse_turn(turn, template)),
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from ``parse_conversations`` to reconcile with the source.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline. Digests cannot be computed in
    parts, so unlike formatting, this audit requires each conversation to fit in a single task.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct("part", F.array_join(lines, "").alias("lines"), "loss_text")
    conversations_df = (
        parse_conversations(formatted, template)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.bool_and("is_valid").alias("is_valid"),
        )
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join("parts.loss_text", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "is_valid",
    )


def _validate_whole(keyed_df: DataFrame, order: RoleStateMachine) -> DataFrame:
    grouped_df = (
        keyed_df.select("key.*", "turn").groupBy("conv_id").agg(_collect_sorted_turns())
    )
    return grouped_df.withColumns(
        {"part": F.lit(0).cast("bigint"), "run": _run_state_machine(order, order.start)}
    )


def _validate_in_parts(keyed_df: DataFrame, order: RoleStateMachine) -> DataFrame:
    """Run the state machine on each part from every possible state, then compose the results in part order."""
    part_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(TURNS_PER_PART)
    )
    sorted_df = materialize(
        sort_in_ranges(keyed_df, ["key", "turn"]).withColumn("part", part_id),
        "conversation-parts",
    )
    parts_df = sorted_df.groupBy("key", "part").agg(_collect_sorted_turns())
    outcomes = _literal_map(
        {state: _run_state_machine(order, state) for state in order.states()}
    )

    def merge_outcome(acc: Column, part: Column) -> Column:
        outcome = F.try_element_at(part["outcomes"], acc["state"])
        return _state_result(
            outcome["state"],
            acc["n_accepted"] + F.coalesce(outcome["n_accepted"], F.lit(0)),
        )

    sorted_parts = F.array_sort(
        F.collect_list(F.struct("part", "outcomes")),
        lambda a, b: F.signum(a["part"] - b["part"]).cast("int"),
    )
    runs_df = (
        parts_df.select("key", "part", outcomes.alias("outcomes"))
        .groupBy("key")
        .agg(
            F.aggregate(
                sorted_parts, _state_result(F.lit(order.start), F.lit(0)), merge_outcome
            ).alias("run")
        )
    )
    return salted_join(
        parts_df, materialize(runs_df, "conversation-runs"), ["key"], "part"
    ).select("key.*", "part", "turns", "run")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list("turn")).alias("turns")


def _run_state_machine(order: RoleStateMachine, start: str) -> Column:
    """Return the ``state`` after ``turns`` (null on an invalid transition) and the number of turns accepted."""
    transitions = _literal_map(
        {
            state: _literal_map(targets)
            for state, targets in order.transitions.items()
            if targets
        }
    )

    def apply_transition(acc: Column, role: Column) -> Column:
        next_state = F.try_element_at(F.try_element_at(transitions, acc["state"]), role)
        return _state_result(
            next_state, acc["n_accepted"] + next_state.isNotNull().cast("int")
        )

    return F.aggregate(
        "turns.role", _state_result(F.lit(start), F.lit(0)), apply_transition
    )


def _state_result(state: Column, n_accepted: Column) -> Column:
    """Build the result struct. The cast also makes ``state`` nullable, which Spark would not infer from a literal."""
    return F.struct(state, n_accepted).cast("struct<state: string, n_accepted: bigint>")


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    escaped_role = _escape(
        turn["role"], [*template.controls, template.separator], template.escape
    )
    label = F.coalesce(
        F.try_element_at(_literal_map(template.labels), turn["role"]),
        F.concat(F.lit(f"{template.escape}r"), escaped_role),
    )
    is_trained = turn["role"].isin(*template.trained_roles)
    return F.array(
        make_segment(
            F.concat(F.lit(template.turn_start), label, F.lit(template.separator)),
            F.lit(False),
        ),
        make_segment(
            _escape(turn["text"], template.controls, template.escape), is_trained
        ),
        make_segment(
            F.lit(template.turn_end), is_trained & F.lit(template.train_on_turn_end)
        ),
    )


def _parse_turn(raw_turn: Column, template: ChatTemplate) -> Column:
    header = F.substring_index(
        F.substr(raw_turn, F.lit(len(template.turn_start) + 1)), template.separator, 1
    )
    text = F.substr(
        raw_turn, F.length(header) + len(template.turn_start + template.separator) + 1
    )
    role = F.coalesce(
        F.try_element_at(
            _literal_map({label: role for role, label in template.labels.items()}),
            header,
        ),
        _unescape(
            F.substr(header, F.lit(3)),
            [*template.controls, template.separator],
            template.escape,
        ),
    )
    return F.struct(
        role.alias("role"),
        _unescape(text, template.controls, template.escape).alias("text"),
    )


def _escape(text: Column, controls: Sequence[str], escape: str) -> Column:
    for raw, escaped in _escape_sequences(controls, escape):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, controls: Sequence[str], escape: str) -> Column:
    for raw, escaped in reversed(_escape_sequences(controls, escape)):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def _escape_sequences(controls: Sequence[str], escape: str) -> list[tuple[str, str]]:
    return [
        (escape, f"{escape}e"),
        *((control, f"{escape}{index}") for index, control in enumerate(controls)),
    ]


def _literal_map(entries: Mapping[str, str | Column]) -> Column:
    return F.create_map(*(F.lit(item) for entry in entries.items() for item in entry))


def _has_self_overlap(string: str) -> bool:
    return any(string.endswith(string[:length]) for length in range(1, len(string)))
