"""The UTF-16 string hash that spreads handles over salts.

A handle's salt is ``(h & 0x0FFFFFFF) % modulus`` where ``h`` is the 32-bit
wrapping hash ``h = 31 * h + unit`` over the text's UTF-16 code units, the
hash the JVM computes for strings. Spark's own ``hash()`` is Murmur3 and gives
different salts, so the fold is written out with built-in expressions.

Only the low 28 bits survive the mask, and those bits of a product or sum
depend only on the low 28 bits of the operands. Masking after every step
therefore gives the same result as masking once at the end, keeps the fold
inside a long and never overflows under ANSI arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK28 = 0x0FFFFFFF


def _code_units(text: Column) -> Column:
    """UTF-16 code units of ``text`` as an array of longs."""
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    # Four hex digits per code unit.
    count = F.length(hexed) / 4
    positions = F.sequence(F.lit(0), (count - 1).cast("int"))
    return F.transform(
        positions,
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"),
    )


def java_string_hash28(text: Column) -> Column:
    """``String.hashCode(text) & 0x0FFFFFFF`` as a long; null for null text."""
    units = F.when(F.length(text) > 0, _code_units(text)).otherwise(
        F.array().cast("array<long>")
    )
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda h, u: (h * 31 + u).bitwiseAND(F.lit(MASK28)),
    )
    return F.when(text.isNotNull(), folded)


def check_modulus(modulus: int) -> int:
    """Reject a modulus below one, as the store does."""
    if not isinstance(modulus, int) or modulus < 1:
        raise ValueError(f"salt modulus must be a positive integer, got {modulus!r}")
    return modulus


def salt_of(text: Column, modulus: int) -> Column:
    """Salt of a handle: its masked string hash modulo ``modulus``, as int."""
    check_modulus(modulus)
    return (java_string_hash28(text) % F.lit(modulus)).cast("int")
