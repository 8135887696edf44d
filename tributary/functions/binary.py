"""Reading fixed-layout binary frames with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds from 1970-01-01 to 2000-01-01, the epoch of replication server times.
PG_EPOCH_OFFSET_MICROS = 946_684_800_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def be_int64(frame: Column | str, position: int) -> Column:
    """Signed big-endian 64-bit integer at a 1-based byte position of a binary column."""
    word = F.substring(_col(frame), position, 8)
    return F.conv(F.hex(word), 16, -10).cast("long")


def frame_tag(frame: Column | str) -> Column:
    """First byte as a one-character string (byte value as its Latin-1 character)."""
    first = F.conv(F.hex(F.substring(_col(frame), 1, 1)), 16, 10).cast("int")
    return F.when(F.octet_length(_col(frame)) > 0, F.chr(first))


def first_byte(frame: Column | str) -> Column:
    return F.conv(F.hex(F.substring(_col(frame), 1, 1)), 16, 10).cast("int")


def pg_micros_to_timestamp(micros: Column | str) -> Column:
    """Microseconds after 2000-01-01 UTC as a timestamp; null when out of range."""
    return F.timestamp_micros(F.try_add(_col(micros), F.lit(PG_EPOCH_OFFSET_MICROS)))
