"""Render conversations as round-trip-validated training text, using only built-in expressions.

The grammar is::

    conversation = { start, content, separator, content, end }
    content      = any text without a marker; a backslash makes the next character literal

The first content of a turn is its role and the second its text. Each turn is rendered, parsed and
compared with its source. If they differ, it is rendered again with stronger escaping. This leaves
ordinary text unchanged and prevents content from injecting extra turns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame

from txnlens.functions.values import string_array_literal, literal
from txnlens.operators.frames import aggregate, project, project_once

_BACKSLASH = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn. Methods take and return SQL expressions."""

    start: str = "<turn>"
    separator: str = "<says>\n"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        if any(len(set(marker)) < 2 or _BACKSLASH in marker for marker in self.markers):
            raise ValueError(
                "a marker needs two different characters, and no backslash"
            )
        if any(inner in outer for inner, outer in permutations(self.markers, 2)):
            raise ValueError("no marker may contain another")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    def render(self, role: str, text: str) -> str:
        start, separator, end = map(literal, self.markers)
        return f"concat({start}, {role}, {separator}, {text}, {end})"

    def parse(self, rendered: str) -> str:
        """Parse ``rendered`` into an array of (``role``, ``text``). Malformed turns are null."""
        start, separator, end = (
            literal(_escape_regex(marker)) for marker in self.markers
        )
        is_terminated = (
            f"endswith(turn, {literal(self.end)}) AND regexp_count(turn, {end}) = 1"
        )
        body = f"left(turn, length(turn) - {len(self.end)})"
        raw_turns = (
            f"filter(split({rendered}, {start}, -1), (turn, i) -> i > 0 OR turn != '')"
        )
        fields = f"transform({raw_turns}, turn -> if({is_terminated}, split({body}, {separator}, -1), NULL))"
        turn_struct = f"named_struct('role', {unescape('field[0]')}, 'text', {unescape('field[1]')})"
        is_valid = f"size(field) = 2 AND (i > 0 OR startswith({rendered}, {literal(self.start)}))"
        return f"transform({fields}, (field, i) -> if({is_valid}, {turn_struct}, NULL))"

    def escapes(self) -> list[Callable[[str], str]]:
        """Return escape functions, weakest first: none, backslashes and markers, all characters."""
        marker_patterns = (
            f"(?<={_escape_regex(m[0])})(?={_escape_regex(m[1:])})"
            for m in self.markers
        )
        escape_pattern = "|".join([_escape_regex(_BACKSLASH), *marker_patterns])
        return [
            lambda content: content,
            lambda content: _escape_matches(content, escape_pattern),
            lambda content: _escape_matches(content, "(?s)."),
        ]


def unescape(content: str) -> str:
    return rf"regexp_replace({content}, r'(?s)\\(.)', '$1')"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) as texts with a loss mask.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``n_escaped`` (turns that needed
    escaping). Each span gives the zero-based ``start`` and ``length``, in code points, of a text
    whose role is in ``trained_roles``. A new part starts every ``turns_per_part`` turn numbers to
    spread very long conversations across tasks; concatenating the parts in order gives the full
    text. Each complete part is parsed again, and the job fails if it does not match its source.

    Null roles and texts are treated as empty, and long texts are not truncated. Every row is a
    turn, including duplicates. Ties on turn number are broken by role, then text; rows with a null
    turn number sort last in the first part. Rows with a null ``conv_id`` form one conversation, and
    empty input returns no rows.
    """
    normalized_df = project(
        turns_df,
        "conv_id",
        "turn",
        part=f"greatest(0, turn DIV {turns_per_part:d})",
        role="make_valid_utf8(coalesce(string(role), ''))",
        text="make_valid_utf8(coalesce(string(text), ''))",
    )
    sorted_turns_expr = (
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text)))"
    )
    turns_expr = f"transform({sorted_turns_expr}, said -> named_struct('role', said.role, 'text', said.text))"
    parts_df = aggregate(normalized_df, ["conv_id", "part"], source=turns_expr)
    parts_df = project_once(
        parts_df,
        "*",
        safe=f"transform(source, said -> {_escape_turn_minimally(template)})",
    )
    rendered_expr = (
        f"transform(safe, said -> {template.render('said.role', 'said.text')})"
    )
    parts_df = project_once(parts_df, "*", rendered=f"array_join({rendered_expr}, '')")
    error_expr = "raise_error('the markers of this chat template run into one another')"
    return project(
        parts_df,
        "conv_id",
        "part",
        text=f"if({template.parse('rendered')} <=> source, rendered, {error_expr})",
        loss_spans=_loss_spans(template, trained_roles),
        n_escaped="size(filter(safe, (said, i) -> said != source[i]))",
    )


def read_back(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted part, adding its ``turns`` and unescaped ``loss_texts`` as columns."""
    loss_text_expr = unescape("substr(text, span.start + 1, span.length)")
    return project(
        formatted_df,
        "*",
        turns=template.parse("text"),
        loss_texts=f"transform(loss_spans, span -> {loss_text_expr})",
    )


def _escape_turn_minimally(template: ChatTemplate) -> str:
    """Build SQL that escapes the turn ``said`` with the weakest escaping that round-trips."""
    when_clauses = []
    for escape in template.escapes():
        role = escape("said.role")
        text = escape("said.text")
        round_trips = f"{template.parse(template.render(role, text))} <=> array(said)"
        when_clauses.append(
            f"WHEN {round_trips} THEN named_struct('role', {role}, 'text', {text})"
        )
    return f"CASE {' '.join(when_clauses)} END"


def _loss_spans(template: ChatTemplate, trained_roles: Sequence[str]) -> str:
    """Build SQL that collects text spans for ``trained_roles`` from the escaped turns in ``safe``."""
    text_start = (
        f"walk.at + {len(template.start) + len(template.separator)} + length(said.role)"
    )
    span = f"named_struct('start', {text_start}, 'length', length(said.text))"
    is_trained_role = f"array_contains({string_array_literal(trained_roles)}, {unescape('said.role')})"
    return f"""aggregate(
        safe,
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
        (walk, said) -> named_struct(
            'at', {text_start} + length(said.text) + {len(template.end)},
            'spans', if({is_trained_role}, array_append(walk.spans, {span}), walk.spans)),
        walk -> walk.spans)"""


def _escape_matches(content: str, pattern: str) -> str:
    return rf"regexp_replace({content}, {literal(pattern)}, r'\\$0')"


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches ``text`` literally."""
    return rf"\Q{text}\E"
