"""Numeric helpers for handling null, NaN and infinite values.

These are applied to hundreds of columns at a time, so they accept and return SQL strings.
"""

from collections.abc import Sequence

from riskmart.functions.expressions import quote_identifier

# A decimal number with optional sign and exponent, optionally padded by spaces, tabs or newlines.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_NUMBER_PATTERN = rf"\A[ \t\r\n]*+({_NUMBER_PATTERN})[ \t\r\n]*+\z"


def double_literal(number: float) -> str:
    """Return an exact SQL double literal. Spark would parse a bare 0.1 as a decimal."""
    return f"double('{float(number)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_double(name: str) -> str:
    """Cast a numeric or boolean column to double, replacing non-finite values with null."""
    return finite_or_null(f"double({quote_identifier(name)})")


def max_skipping_nan(value: str) -> str:
    """Build a max aggregate that returns NaN only if all non-null values are NaN.

    Spark orders NaN above all numbers, so ``max`` would return it; ``min`` of the negation doesn't.
    """
    return f"-min(-({value}))"


def zero_if_null(value: str) -> str:
    """Replace null with 0. Unlike ``fillna``, this preserves NaN, which marks a corrupt measure."""
    return f"coalesce({value}, 0)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double, returning null for malformed input or overflow.

    A plain cast would also accept 'NaN', 'inf', hexadecimal and type suffixes such as '5d'.
    """
    return finite_or_null(
        f"try_cast(regexp_extract({text}, r'{_PADDED_NUMBER_PATTERN}') AS DOUBLE)"
    )


def bucket_index(value: str, boundaries: Sequence[float]) -> str:
    """Build a SQL binary search that counts the ascending ``boundaries`` at or below the value."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left_expr = build_search_expr(low, mid)
        right_expr = build_search_expr(mid + 1, high)
        return f"if({value} < {double_literal(boundaries[mid])}, {left_expr}, {right_expr})"

    return build_search_expr(0, len(boundaries))
