"""Hourly message volume per table, and a forecast based on daily seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    timestamp_millis,
    try_divide,
    unix_millis,
    var_samp,
    when,
)

from rowtide.functions.times import epoch_millis
from rowtide.operators.positions import count_messages
from rowtide.operators.routing import filter_subscribed_messages, table_name_from_topic
from rowtide.tables import Table

_HOUR_MS = 3_600_000


def hourly_volume(
    messages: DataFrame, tables: Sequence[Table], start: datetime, end: datetime
) -> DataFrame:
    """Count distinct messages (``actual``) per table and epoch ``hour`` in [start, end), including empty hours."""
    start_hour = _to_epoch_hour(start)
    end_hour = _to_epoch_hour(end)
    arrival_ts = col("timestamp")
    hourly_messages = (
        filter_subscribed_messages(messages, tables)
        .where(
            (arrival_ts >= _from_epoch_hour(lit(start_hour)))
            & (arrival_ts < _from_epoch_hour(lit(end_hour)))
        )
        .withColumns(
            {
                "table_name": table_name_from_topic(tables),
                "hour": floor(unix_millis(arrival_ts) / _HOUR_MS),
            }
        )
    )
    counts = count_messages(hourly_messages, ["table_name", "hour"]).select(
        "table_name", "hour", "n_messages"
    )
    zero_counts = messages.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).select(
        explode(lit([table.name for table in tables])).alias("table_name"),
        col("id").alias("hour"),
        lit(0).alias("n_messages"),
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("table_name", "hour")
        .agg(F.sum("n_messages").alias("actual"))
    )


def forecast_volume(volume: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast :func:`hourly_volume` from ``cutoff`` onward, using only earlier hours as training data.

    A table's hour-of-day mean is noisy at low volume, while tables in the same database tend to
    share a daily seasonality. The forecast therefore shrinks the table's mean toward the pooled
    seasonal profile, scaled to the table's volume, by the fraction of their difference explained by
    noise (James-Stein shrinkage). A table with a distinct seasonal pattern retains it.

    The window functions process one row per table and hour, regardless of message volume.
    """
    is_training = col("hour") < _to_epoch_hour(cutoff)
    hour_of_day = pmod("hour", lit(24))
    table_hour_window = Window.partitionBy("table_name", hour_of_day)
    table_window = Window.partitionBy("table_name")
    observed = when(is_training, col("actual"))
    table_mean = col("own")
    pooled_mean = col("cycle")
    prior_mean = col("shared")

    def ratio_of_means(numerator: Column, denominator: Column) -> Column:
        return coalesce(
            try_divide(
                avg(numerator).over(table_window), avg(denominator).over(table_window)
            ),
            lit(0.0),
        )

    means = volume.withColumns(
        {
            "own": coalesce(avg(observed).over(table_hour_window), lit(0.0)),
            "noise": try_divide(
                var_samp(observed).over(table_hour_window),
                count(observed).over(table_hour_window),
            ),
            "cycle": coalesce(
                avg(observed).over(Window.partitionBy(hour_of_day)), lit(0.0)
            ),
        }
    )
    shrinkage = least(
        lit(1.0), ratio_of_means(col("noise"), (table_mean - prior_mean) ** 2)
    )
    return (
        means.withColumn(
            "shared", pooled_mean * ratio_of_means(table_mean, pooled_mean)
        )
        .withColumn(
            "predicted", F.round(table_mean + shrinkage * (prior_mean - table_mean), 6)
        )
        .where(~is_training)
        .select(
            "table_name",
            _from_epoch_hour(col("hour")).alias("hour_start"),
            "actual",
            "predicted",
        )
    )


def _to_epoch_hour(timestamp: datetime) -> int:
    return epoch_millis(timestamp) // _HOUR_MS


def _from_epoch_hour(hour: Column) -> Column:
    return timestamp_millis(hour.cast("long") * _HOUR_MS)
