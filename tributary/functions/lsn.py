"""Log positions: 64-bit integers written as 'HI/LO' in hexadecimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LSN_TEXT = r"^[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lsn_from_text(c: Column | str) -> Column:
    """'HI/LO' (hex, either case) to HI * 2^32 + LO as a long; null when not a position."""
    c = _col(c)
    hi = F.conv(F.split_part(c, F.lit("/"), F.lit(1)), 16, 10).cast("long")
    lo = F.conv(F.split_part(c, F.lit("/"), F.lit(2)), 16, 10).cast("long")
    return F.when(c.rlike(LSN_TEXT), F.shiftleft(hi, 32).bitwiseOR(lo))


def lsn_to_text(c: Column | str) -> Column:
    """A long position as 'HI/LO': upper-case hex halves without leading zeros."""
    c = _col(c)
    hi = F.shiftrightunsigned(c, 32)
    lo = c.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.concat(F.upper(F.hex(hi)), F.lit("/"), F.upper(F.hex(lo)))
