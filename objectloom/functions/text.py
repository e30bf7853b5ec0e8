"""Text forms of values as they appear in index fields."""

from __future__ import annotations


def plain_decimal_sql(text: str) -> str:
    """SQL that writes a number given as ``5.0E-4`` in plain decimals, ``0.0005``.

    ``text`` is SQL for the number's shortest exact text. Its digits are moved,
    not computed anew, so none gets lost.
    """
    zeros = f"repeat('0', -CAST(substring_index({text}, 'E', -1) AS INT) - 1)"
    digits = f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    return f"concat(CASE WHEN {text} LIKE '-%' THEN '-0.' ELSE '0.' END, {zeros}, {digits})"
