"""Convert DataFrame columns between database types and wire types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from rowtide.functions.wire_types import from_wire, to_wire


def encode_columns(df: DataFrame) -> DataFrame:
    """Encode decimals as strings, timestamps as epoch milliseconds and dates as epoch days."""
    return df.withColumns(
        {field.name: to_wire(col(field.name), field.dataType) for field in df.schema}
    )


def decode_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Decode the columns in ``target_schema`` back to their database types.

    Values that fail to convert become null and are counted per row in the added ``n_unconverted`` column.
    """
    decoded = {
        field.name: from_wire(col(field.name), field.dataType)
        for field in target_schema
    }
    failure_flags = (
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in decoded.items()
    )
    return df.withColumns({**decoded, "n_unconverted": sum(failure_flags, lit(0))})
