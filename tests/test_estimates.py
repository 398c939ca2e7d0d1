"""Compare the approximate metrics and forecasting jobs against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from math import isfinite, pi, sin
from random import Random

import pytest
from rowtide.operators import metrics
from rowtide.operators.forecasting import forecast_volume
from rowtide.plans import monitoring
from tests.support.duck import run_query
from tests.support.spark import make_df, collect_multiset


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_changed_key_estimates_are_within_tolerance(spark, shop):
    exact_rows = run_query(
        shop,
        """SELECT table_name, coalesce(kafka_ts::DATE::VARCHAR, 'all'), count(*), count(DISTINCT id)
           FROM changes GROUP BY table_name, ROLLUP (kafka_ts::DATE)""",
    )
    estimates = {
        row[:2]: row
        for row in monitoring.approx_changed_keys(spark, str(shop)).collect()
    }
    assert set(estimates) == {row[:2] for row in exact_rows}
    for table_name, period, n_changes, n_keys in exact_rows:
        assert estimates[table_name, period].n_changes == n_changes
        assert estimates[table_name, period].approx_keys == pytest.approx(
            n_keys, rel=0.05, abs=2
        )


def test_key_estimate_stays_accurate_when_cardinality_exceeds_sketch_size(spark):
    changes_df = spark.range(600_000).selectExpr(
        "'t' AS table_name",
        "timestamp_seconds(id DIV 300000 * 86400) AS kafka_ts",
        "struct(id % 400000 AS id) AS image",
    )
    estimates = {
        row.period: row.approx_keys
        for row in metrics.estimate_changed_keys(changes_df, ["id"]).collect()
    }
    assert estimates == pytest.approx(
        {"1970-01-01": 300_000, "1970-01-02": 300_000, "all": 400_000}, rel=0.05
    )


def assert_frequent_values(estimates, exact_counts):
    totals = Counter()
    for (key_name, _), n in exact_counts.items():
        totals[key_name] += n
    assert {key for key, n in exact_counts.items() if n >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in estimates
    }
    for row in estimates:
        assert row.n_total == totals[row.key_name]
        assert exact_counts[row[:2]] >= 0.005 * row.n_total
        assert abs(row.approx_count - exact_counts[row[:2]]) <= 0.005 * row.n_total


def test_detects_hot_keys_and_excludes_infrequent_keys(spark, shop):
    exact_rows = run_query(
        shop,
        """SELECT table_name || '.' || name, value, count(*)
           FROM (UNPIVOT (SELECT table_name, id, customer_id, product_id FROM changes) ON id, customer_id, product_id)
           WHERE name = 'id' OR table_name = 'orders' GROUP BY ALL""",
    )
    assert_frequent_values(
        monitoring.approx_hot_keys(spark, str(shop)).collect(),
        {row[:2]: row[2] for row in exact_rows},
    )


def test_detects_hot_key_at_threshold_in_high_cardinality_data(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    changes_df = spark.range(300_000).selectExpr(
        "'t' AS table_name", f"struct({key_expr} AS id) AS image"
    )
    exact_counts = Counter(
        ("t.id", -1 if n % 100 == 0 else -2 if n % 250 == 1 else n)
        for n in range(300_000)
    )
    assert_frequent_values(
        metrics.frequent_values(changes_df, {"t": ["id"]}).collect(), exact_counts
    )


def test_lag_quantiles_are_within_rank_tolerance(spark, shop):
    exact_rows = run_query(
        shop,
        """SELECT table_name, day, list(lag ORDER BY lag) FROM (
               SELECT DISTINCT table_name, partition, "offset", kafka_ts::DATE AS day,
                      epoch_ms(kafka_ts) - src_ts_ms AS lag
               FROM changes WHERE cdc_op <> 'r' AND src_ts_ms BETWEEN -62135596800000 AND 253402300799999
           ) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in monitoring.replication_lag_quantiles(spark, str(shop)).collect()
    }
    assert set(estimates) == {row[:2] for row in exact_rows}
    for table_name, day, lags in exact_rows:
        row, tolerance = estimates[table_name, day], 0.002 * len(lags) + 1
        assert (row.n_changes, row.max_lag_ms) == (len(lags), lags[-1])
        for quantile, lag in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, lag) + tolerance
            )


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, shop):
    start = datetime(2024, 12, 26)
    cutoff = datetime(2025, 1, 6)
    hourly_rows = run_query(
        shop,
        """SELECT table_name, date_trunc('hour', kafka_ts), count(DISTINCT (partition, "offset"))
           FROM shop_events GROUP BY ALL""",
    )
    actual_counts = {row[:2]: row[2] for row in hourly_rows}
    hourly_means = defaultdict(float)
    for (table_name, hour), n in actual_counts.items():
        hourly_means[table_name, hour.hour] += (
            n / (cutoff - start).days if start <= hour < cutoff else 0
        )

    rows = monitoring.traffic_forecast(spark, str(shop)).toArrow().to_pylist()
    assert (
        len({(row["table_name"], row["hour_start"]) for row in rows})
        == len(rows)
        == 3 * 48
    )
    forecast_error = baseline_error = 0
    for row in rows:
        assert row["actual"] == actual_counts.get(
            (row["table_name"], row["hour_start"].replace(tzinfo=None)), 0
        )
        assert isfinite(row["predicted"]) and row["predicted"] >= 0
        forecast_error += abs(row["actual"] - row["predicted"])
        baseline_error += abs(
            row["actual"] - hourly_means[row["table_name"], row["hour_start"].hour]
        )
    assert forecast_error <= 1.25 * baseline_error


def test_forecast_learns_per_table_seasonality_without_data_leakage(spark):
    rng = Random(0)
    cutoff = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=10)

    def get_seasonal_volume(table, hour):
        return 100 + (80 if table == "day" else -80) * sin(2 * pi * hour / 24)

    training_rows = [
        (t, hour, round(rng.gauss(get_seasonal_volume(t, hour), 4)))
        for t in ("day", "night")
        for hour in range(240)
    ]

    def run_forecast(holdout_volume):
        hourly_rows = training_rows + [
            (table, hour, holdout_volume)
            for table in ("day", "night")
            for hour in range(240, 264)
        ]
        forecast_df = forecast_volume(
            make_df(
                spark, "table_name string, hour bigint, actual bigint", hourly_rows
            ),
            cutoff,
        )
        return collect_multiset(
            forecast_df, "table_name", "unix_seconds(hour_start) DIV 3600", "predicted"
        )

    predictions = run_forecast(holdout_volume=0)
    assert predictions == run_forecast(holdout_volume=1_000_000)
    assert all(
        predicted == pytest.approx(get_seasonal_volume(table, hour), abs=5)
        for table, hour, predicted in predictions
    )
