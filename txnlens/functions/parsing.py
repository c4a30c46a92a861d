"""Strict parsers for numeric fields in export files.

Spark's casts also accept forms such as ``77d``, ``NaN`` or a leading tab. In an export these
indicate a malformed field, so values are validated against a regex before casting.
"""

from txnlens.functions.values import string_array_literal, is_finite

_INTEGER_PATTERN = r"r'^[+-]?[0-9]++\z'"
_DECIMAL_PATTERN = (
    r"r'^[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
)

# Ordered from narrowest to widest: a value of one type also fits all later types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a 32-bit integer; null for anything else."""
    return f"try_cast(if({text} RLIKE {_INTEGER_PATTERN}, {text}, NULL) AS int)"


def parse_decimal(text: str) -> str:
    """Parse an ASCII decimal as the nearest double; infinite on overflow, null if malformed."""
    return f"try_cast(if({text} RLIKE {_DECIMAL_PATTERN}, {text}, NULL) AS double)"


def narrowest_type_index(text: str) -> str:
    """Return the index of the first type in ``WIDENING_TYPES`` that fits; null for empty text."""
    return f"""CASE
        WHEN {text} = '' THEN NULL
        WHEN NOT {text} RLIKE {_DECIMAL_PATTERN} THEN 3
        WHEN NOT {is_finite(f"try_cast({text} AS double)")} THEN 3
        WHEN NOT {text} RLIKE {_INTEGER_PATTERN} THEN 2
        WHEN try_cast({text} AS bigint) IS NULL THEN 2
        WHEN try_cast({text} AS bigint) BETWEEN -2147483648 AND 2147483647 THEN 0
        ELSE 1 END"""


def type_name(index: str) -> str:
    """Map a ``narrowest_type_index`` result to its type name; null (no values) maps to string."""
    return f"{string_array_literal(WIDENING_TYPES)}[coalesce({index}, {WIDENING_TYPES.index('string')})]"
