"""Strict text-to-value conversions that never throw on dirty input.

Patterns end in ``\\z``: ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# ISO date-time: date, 'T' or space, time, optional fraction, optional Z or +HH:MM / -HH:MM.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Characters Python's str.strip() removes: Unicode white space plus the ASCII separators.
PY_WHITESPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(c: Column | str) -> Column:
    """Double for text holding a decimal number (exponent allowed), else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_WITH_EXPONENT), c.try_cast("double"))


def decimal_text_to_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal rounded half away from zero for plain decimal text, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def numeric_text(c: Column | str) -> Column:
    """Decimal(38,10) for text holding a decimal number (exponent allowed), else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_WITH_EXPONENT), c.try_cast("decimal(38,10)"))


def iso_timestamp(c: Column | str) -> Column:
    """Timestamp for ISO date-time text; text without an offset is read as UTC.

    Anything else (date only, other layouts, impossible dates) gives null. The result does
    not depend on the session time zone.
    """
    c = _col(c)
    zoned = F.when(c.rlike(HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def python_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip`` does."""
    return F.regexp_replace(_col(c), rf"^{PY_WHITESPACE}+|{PY_WHITESPACE}+\z", "")
