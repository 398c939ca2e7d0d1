"""Helpers for adding computed columns to DataFrames with arbitrary existing column names."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowtide.functions.columns import spare_name
from rowtide.llm.arrays import text_slices

_PYTHON_TEXT_BYTES = 2 << 20


def whole_text(column: str | Column) -> Column:
    """Sanitise a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = spare_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def make_text_udf(
    func_factory: Callable[[], Callable[[str], Any]], result_type: str
) -> Callable[[str | Column], Column]:
    """Build a UDF that calls ``func_factory()`` once per task and applies the returned function to each sanitised text.

    Data is exchanged as Arrow batches. The UDF is marked nondeterministic so Catalyst does not copy it into filters.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk in text_slices(batch, _PYTHON_TEXT_BYTES):
                yield pa.array(
                    [func(text) for text in batch[chunk].to_pylist()], arrow_type
                )

    text_udf = arrow_udf(apply, spark_type).asNondeterministic()
    return lambda column: text_udf(whole_text(column))
