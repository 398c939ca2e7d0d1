"""Wire format conversions for database types: decimals as strings, timestamps and dates as epoch values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    timestamp_add,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.times import date_from_days, timestamp_from_millis

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def to_wire(value: Column, data_type: DataType) -> Column:
    """Encode a value of the given type in its wire format. Timestamps are truncated to milliseconds."""
    match data_type:
        case DecimalType():
            # Unlike cast, try_cast never uses scientific notation, regardless of ANSI mode.
            return value.try_cast("string")
        case TimestampType():
            return unix_millis(value)
        case TimestampNTZType():
            return unix_millis(
                concat(value.cast("string"), lit("Z")).cast("timestamp_ltz")
            )
        case DateType():
            return unix_date(value)
    return value


def from_wire(value: Column, data_type: DataType) -> Column:
    """Decode a wire value as the given type, or return null if it is invalid for that type."""
    match data_type:
        case DecimalType():
            return when(value.rlike(_PLAIN_DECIMAL_PATTERN), value.try_cast(data_type))
        case TimestampType():
            return timestamp_from_millis(value)
        case TimestampNTZType():
            millis = unix_millis(timestamp_from_millis(value))
            return timestamp_add(
                "MILLISECOND", millis, lit("1970-01-01").cast(data_type)
            )
        case DateType():
            return date_from_days(value)
    return value
