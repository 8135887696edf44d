"""Column expressions shared by the operators. All are built-in Spark SQL, no Python UDFs."""

from tributary.functions.text import (
    decimal_text_to_double,
    decimal_text_to_money,
    iso_timestamp,
    numeric_text,
    python_strip,
    utc_date,
)
from tributary.functions.lsn import lsn_from_text, lsn_to_text
from tributary.functions.binary import (
    be_int64,
    frame_tag,
    pg_micros_to_timestamp,
)

__all__ = [
    "decimal_text_to_double",
    "decimal_text_to_money",
    "iso_timestamp",
    "numeric_text",
    "python_strip",
    "utc_date",
    "lsn_from_text",
    "lsn_to_text",
    "be_int64",
    "frame_tag",
    "pg_micros_to_timestamp",
]
