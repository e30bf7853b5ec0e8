"""Epoch-millisecond instants rendered as UTC text.

The arithmetic is done on integers and calendar days, so the result never
depends on the session time zone and rounds toward minus infinity before
1970 as well as after.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _parts(ms: Column):
    ms = ms.cast("long")
    seconds = ((ms - F.pmod(ms, F.lit(1000))) / 1000).cast("long")
    days = ((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int")
    second_of_day = F.pmod(seconds, F.lit(86400))
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    hh = F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0")
    mi = F.lpad(F.pmod((second_of_day / 60).cast("long"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(second_of_day, F.lit(60)).cast("string"), 2, "0")
    millis = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    return date, hh, mi, ss, millis


def epoch_ms_to_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC of ``floor(ms / 1000)``; null stays null."""
    date, hh, mi, ss, _ = _parts(ms)
    text = F.concat(date.cast("string"), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss)
    return F.when(ms.isNotNull(), text)


def epoch_ms_to_compact(ms: Column) -> Column:
    """``yyyyMMddHHmmssSSS`` in UTC, the index's time-field format."""
    date, hh, mi, ss, millis = _parts(ms)
    text = F.concat(F.regexp_replace(date.cast("string"), "-", ""), hh, mi, ss, millis)
    return F.when(ms.isNotNull(), text)
