"""SQL literals, validation predicates and conversion helpers."""

import math
from collections.abc import Iterable, Sequence

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_LITERAL_KEYWORDS = ("null", "true", "false")


def literal(value: str | float | None) -> str:
    """Build a SQL literal, hex-encoding strings with special characters to prevent injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = all(char.isalnum() or char in "_ -." for char in value)
        return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def quoted(name: str) -> str:
    """Quote a column name if needed, so that e.g. ``amount-1`` is not parsed as an expression."""
    is_safe = (
        name.isascii() and name.isidentifier() and name.lower() not in _LITERAL_KEYWORDS
    )
    return name if is_safe else f"`{name.replace('`', '``')}`"


def category_key(value: str) -> str:
    """Encode each category as a distinct non-null string, for use as a null-safe join key."""
    return f"coalesce(concat('=', string({value})), 'null')"


def string_array_literal(values: Iterable[str | None]) -> str:
    """Build an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return f"(abs(double({value})) < double('inf'))"


def all_finite(values: Iterable[str]) -> str:
    return " AND ".join(is_finite(value) for value in values) or "true"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def is_binary_label(value: str) -> str:
    """Check whether the value is a valid class label (0 or 1)."""
    return f"({value} IN (0, 1))"


def majority(frauds: str, n: str) -> str:
    """Return the majority class; ties resolve to 0."""
    return f"int(2 * {frauds} > {n})"


def period_number(step: str, period_hours: int) -> str:
    """Convert a 1-based hourly step to a 0-based period index."""
    return f"int(floor((bigint({step}) - 1) / {period_hours}))"


def bucket_number(value: str, cut_points: Iterable[float]) -> str:
    """Return a finite value's bucket index: the number of distinct cut points at or below it."""
    sorted_cuts = sorted(set(cut_points))
    if not sorted_cuts:
        return "0"
    cases = " ".join(
        f"WHEN {value} < {literal(cut)} THEN {i}" for i, cut in enumerate(sorted_cuts)
    )
    return f"CASE {cases} ELSE {len(sorted_cuts)} END"


def index_of(name: str, names: Sequence[str]) -> str:
    """Return the 1-based position of the value of ``name`` in ``names``."""
    return f"array_position({string_array_literal(names)}, {name})"


def column_value_by_name(name: str, columns: Iterable[str]) -> str:
    """Return the value of the column whose name is stored in ``name``; null if none matches."""
    cases = " ".join(f"WHEN {literal(column)} THEN {column}" for column in columns)
    return f"CASE {name} {cases} END" if cases else "NULL"


def round_to_bits(value: str, bits: int) -> str:
    """Round a finite double to ``bits`` significant bits. The rounding is monotonic.

    Uses Veltkamp's splitting (Dekker, 1971), which quantizes to a logarithmic grid with one
    multiplication. Values large enough to overflow the product are temporarily scaled down.
    """
    factor = literal(2.0 ** (53 - bits) + 1)
    scale = literal(2.0**64)

    def veltkamp_split(x: str) -> str:
        return f"({x} * {factor} - ({x} * {factor} - {x}))"

    return f"if(abs({value}) < 1e290D, {veltkamp_split(value)}, {veltkamp_split(f'({value} / {scale})')} * {scale})"
