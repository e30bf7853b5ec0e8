"""Column expressions: string hash and salts, row keys, dates and text."""

from objectloom.functions.dates import epoch_ms_to_compact, epoch_ms_to_text
from objectloom.functions.hashing import java_string_hash28, salt_of
from objectloom.functions.keys import (
    key_salt,
    key_salt_error,
    padded_row_key,
    salt_width,
    unpadded_row_key,
    unsalt,
)

__all__ = [
    "epoch_ms_to_compact",
    "epoch_ms_to_text",
    "java_string_hash28",
    "salt_of",
    "key_salt",
    "key_salt_error",
    "padded_row_key",
    "salt_width",
    "unpadded_row_key",
    "unsalt",
]
