"""Salted row keys: ``<salt>:<handle>``, and taking them apart again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from objectloom.functions.hashing import check_modulus, salt_of


def salt_width(modulus: int) -> int:
    """Digits of the largest salt, ``modulus - 1``; one digit for modulus 1."""
    check_modulus(modulus)
    return len(str(modulus - 1))


def padded_row_key(handle: Column, modulus: int, salt: Column | None = None) -> Column:
    """Lookup form of the row key: salt zero-padded to ``salt_width``."""
    salt = salt_of(handle, modulus) if salt is None else salt
    return F.concat(F.lpad(salt.cast("string"), salt_width(modulus), "0"), F.lit(":"), handle)


def unpadded_row_key(handle: Column, modulus: int, salt: Column | None = None) -> Column:
    """Bulk-file form of the row key: the salt in plain decimal."""
    salt = salt_of(handle, modulus) if salt is None else salt
    return F.concat(salt.cast("string"), F.lit(":"), handle)


def unsalt(row_key: Column) -> Column:
    """Everything after the first ':'; a key without ':' comes back unchanged."""
    pos = F.instr(row_key, ":")
    return F.when(pos > 0, row_key.substr(pos + 1, F.length(row_key))).otherwise(row_key)


def _salt_prefix(row_key: Column) -> Column:
    return F.substring_index(row_key, ":", 1)


def key_salt(row_key: Column) -> Column:
    """The decimal integer before the first ':', or null when there is none."""
    prefix = _salt_prefix(row_key)
    ok = (F.instr(row_key, ":") > 0) & prefix.rlike("^[0-9]+$")
    return F.when(ok, prefix.try_cast("int"))


def key_salt_error(row_key: Column) -> Column:
    """``'bad_key'`` when a row key has no integer salt, else null."""
    return F.when(key_salt(row_key).isNull(), F.lit("bad_key"))


def key_salt_strict(row_key: Column) -> Column:
    """Like ``key_salt`` but fails the job on the first bad key."""
    salt = key_salt(row_key)
    return F.when(salt.isNull(), F.raise_error(F.concat(F.lit("row key has no integer salt: "), row_key))).otherwise(salt)


# Row-key parsing written as SQL, independent checks of ``unsalt`` and
# ``key_salt`` over a dump of the store.
UNSALT_ROW_KEYS_SQL = """
SELECT row_key,
       CASE WHEN strpos(row_key, ':') > 0 THEN substr(row_key, strpos(row_key, ':') + 1) ELSE row_key END AS handle
FROM stored_cells
"""

PARSE_ROW_KEY_SALTS_SQL = """
SELECT row_key,
       CASE WHEN strpos(row_key, ':') > 0 AND regexp_full_match(split_part(row_key, ':', 1), '[0-9]+')
            THEN CAST(split_part(row_key, ':', 1) AS INTEGER) END AS salt,
       CASE WHEN strpos(row_key, ':') > 0 AND regexp_full_match(split_part(row_key, ':', 1), '[0-9]+')
            THEN NULL ELSE 'bad_key' END AS error
FROM stored_cells
"""

LIST_HANDLES_SQL = """
SELECT CASE WHEN strpos(row_key, ':') > 0 THEN substr(row_key, strpos(row_key, ':') + 1) ELSE row_key END AS handle
FROM stored_cells
"""
