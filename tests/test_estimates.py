"""Validate approximation and ML jobs against exact results and held-out data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowrelay.operators import traffic
from rowrelay.operators.deletion_risk import (
    LABEL,
    build_deletion_features,
    score_deletion_risk,
)
from rowrelay.plans import monitoring
from rowrelay.plans.inputs import KEY, read_archive
from rowrelay.plans.sql import build_standalone_sql
from tests.odd_tables import EdgeCaseTables, write_tables
from tests.support import MONDAY, MONDAY_MS, connect_duckdb, make_df, rows

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return str(data_root / "sf0.01")
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_tables(edge_case_dir, EdgeCaseTables(seed=4).tables())
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def exact(data_dir):
    with connect_duckdb(Path(data_dir)) as connection:
        yield lambda sql: connection.execute(build_standalone_sql(sql)).fetchall()


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    return statistics.fmean(
        (p > n) + (p == n) / 2 for p in positives for n in negatives
    )


def test_approx_batch_count_is_within_five_percent(spark, data_dir, exact):
    expected = dict(
        exact("SELECT msg_ts::DATE, count(*) FROM wrapped_messages GROUP BY ALL")
    )
    actual = dict(monitoring.approx_batch_count(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=0.05)


def test_approx_distinct_keys_is_within_five_percent(spark, data_dir, exact):
    daily_keys = exact("SELECT DISTINCT msg_ts::DATE, id_numeric FROM keyed_archive")
    actual = rows(monitoring.approx_distinct_keys(spark, data_dir))
    assert [row[0] for row in actual] == sorted({day for day, _ in daily_keys})
    for day, *estimates in actual:
        expected = [
            len({k for d, k in daily_keys if 0 <= (day - d).days < window})
            for window in (1, 7, 9999)
        ]
        assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_hot_keys_finds_all_hot_keys_with_bounded_count_error(
    spark, data_dir, exact
):
    counts = Counter(key for (key,) in exact("SELECT id_numeric FROM wrapped_events"))
    del counts[None]
    actual = dict(monitoring.approx_hot_keys(spark, data_dir).collect())
    total = counts.total()
    assert {key for key in counts if counts[key] >= 0.005 * total} <= actual.keys()
    assert min(counts[key] for key in actual) >= 0.004 * total
    assert actual == pytest.approx(
        {key: counts[key] for key in actual}, abs=0.001 * total
    )


def test_approx_lag_quantiles_have_bounded_rank_error(spark, data_dir, exact):
    lags_by_topic = dict(exact("""SELECT topic, list(lag) FROM (
                SELECT DISTINCT topic, msg_offset, msg_partition, epoch_us(msg_ts) // 1000
                    - if(topic = 'envelope_messages', envelope_ms, __source_ts_ms) AS lag
                FROM typed_rows WHERE place = if(topic = 'bare_messages', 'top', 'payload')
            ) WHERE lag IS NOT NULL GROUP BY topic"""))
    actual = rows(monitoring.approx_lag_quantiles(spark, data_dir))
    expected_keys = [
        (topic, permille)
        for topic in sorted(lags_by_topic)
        for permille in (500, 900, 990, 999)
    ]
    assert [row[:2] for row in actual] == expected_keys
    for topic, permille, estimate in actual:
        count = len(lags_by_topic[topic])
        ranks = [
            rank
            for rank, lag in enumerate(sorted(lags_by_topic[topic]), 1)
            if lag == estimate
        ]
        assert (
            min(abs(rank - count * permille / 1000) for rank in ranks)
            <= 0.0005 * count + 1
        )


@pytest.mark.parametrize("data_dir", ["ordinary"], indirect=True)
def test_forecast_is_no_worse_than_hour_of_week_median_baseline(spark, data_dir, exact):
    sql = (
        "SELECT date_trunc('hour', msg_ts) FROM (SELECT DISTINCT * FROM change_archive)"
    )
    counts = Counter(row[0] for row in exact(sql))
    start = datetime(2025, 2, 24)
    history = defaultdict(list)
    for hours_ago in range(1, (start - min(counts)) // HOUR + 1):
        history[-hours_ago % 168].append(counts[start - hours_ago * HOUR])
    forecast_rows = rows(monitoring.forecast_change_volume(spark, data_dir))
    horizon = [start + n * HOUR for n in range(168)]
    assert [row[:2] for row in forecast_rows] == [
        (hour, counts[hour]) for hour in horizon
    ]
    baseline_error = sum(
        abs(counts[hour] - statistics.median(history[n]))
        for n, hour in enumerate(horizon)
    )
    assert (
        sum(abs(actual - forecast) for _, actual, forecast in forecast_rows)
        <= baseline_error
    )


def test_forecast_captures_seasonality_despite_spikes_outages_and_duplicates(spark):
    def seasonal_volume(hour: int) -> int:
        return (40 if hour % 168 < 120 else 20) if 8 <= hour % 24 < 20 else 0

    volumes = {hour: seasonal_volume(hour) for hour in range(8, 4 * 168)} | {
        10: 5000,
        200: 0,
    }
    timestamps = [
        MONDAY + hour * HOUR for hour, volume in volumes.items() for _ in range(volume)
    ]
    messages = [(offset, 0, ts, None, None) for offset, ts in enumerate(timestamps)]
    forecast_df = traffic.forecast_volume(
        make_df(spark, messages + messages[::3]), date(2025, 3, 31)
    )
    assert [row[2] for row in rows(forecast_df)] == pytest.approx(
        [seasonal_volume(hour) for hour in range(168)]
    )


def test_forecast_does_not_use_future_data(spark, data_dir):
    archive_df = read_archive(spark, data_dir)
    start = date(2025, 2, 24)
    full_data_forecast, history_only_forecast = (
        [row[2] for row in rows(traffic.forecast_volume(changes_df, start))]
        for changes_df in (archive_df, archive_df.filter(f"date(msg_ts) < '{start}'"))
    )
    assert full_data_forecast == pytest.approx(history_only_forecast)


def test_deletion_scores_generalize_to_held_out_customers(spark, data_root):
    with connect_duckdb(data_root / "sf0.1") as connection:
        sql = """SELECT id_numeric, (email IS NULL)::INT + (phone IS NULL)::INT, id_numeric IN (
                SELECT id_numeric FROM keyed_archive
                WHERE msg_ts >= '2025-02-03' AND __deleted = 'true')
            FROM keyed_archive WHERE msg_ts < '2025-02-03'
            QUALIFY __deleted IS DISTINCT FROM 'true' AND 1 = row_number() OVER (
                PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC)"""
        active_customers = sorted(
            connection.execute(build_standalone_sql(sql)).fetchall()
        )
    predictions = rows(
        monitoring.predict_customer_deletion(spark, str(data_root / "sf0.1"))
    )
    assert [row[:3] for row in predictions] == [
        (key, key % 5 == 0, label) for key, _, label in active_customers
    ]
    assert all(0 <= row[3] <= 1 for row in predictions)
    missing_contacts_auc = area_under_curve(
        [row[1:] for row in active_customers if row[0] % 5 == 0]
    )
    model_auc = area_under_curve(
        [(score, label) for _, held_out, label, score in predictions if held_out]
    )
    assert model_auc >= missing_contacts_auc - 0.05


def test_deletion_model_learns_injected_signal(spark):
    changes = [(0, 0, MONDAY, None, None, None, "true")]
    for key in range(300):
        is_deleted = key % 3 == 0
        changes += [
            (key, 1, MONDAY, key, None if is_deleted else "a@x.example", "c", None)
        ] * 2
        changes.append(
            (
                key,
                2,
                MONDAY + 48 * HOUR,
                key,
                None,
                "u",
                "true" if is_deleted else "TRUE",
            )
        )
    schema = f"""msg_offset bigint, msg_partition int, msg_ts timestamp_ntz, {KEY} bigint,
        email string, __op string, __deleted string"""
    features_df = build_deletion_features(
        make_df(spark, changes, schema), KEY, ["email"], date(2025, 3, 4)
    )
    scores_df = score_deletion_risk(
        features_df, KEY, held_out=F.col(KEY) >= 200
    ).filter("held_out")
    assert area_under_curve(rows(scores_df.select("score", LABEL))) == 1


def test_held_out_labels_do_not_leak_into_deletion_scores(spark, data_dir):
    features_df = build_deletion_features(
        read_archive(spark, data_dir), KEY, ["email"], date(2025, 2, 3)
    )
    held_out = F.col(KEY) % 5 == 0
    flipped_df = features_df.withColumn(LABEL, F.col(LABEL) != held_out)
    original_scores, flipped_scores = (
        dict(score_deletion_risk(df, KEY, held_out).select(KEY, "score").collect())
        for df in (features_df, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores)


def test_injected_anomalies_are_detected_without_false_positives(spark):
    rng, events = random.Random(0), []
    incident_types = [
        "outage",
        "surge",
        "bulk_delete",
        "faulty_producer",
        "delayed_delivery",
    ]
    incidents = {
        36 + 24 * day: incident_type for day, incident_type in enumerate(incident_types)
    }
    operations_by_incident = {
        "bulk_delete": ["u", "d", "d"],
        "faulty_producer": ["u", None],
    }
    for hour in range(168):
        incident, baseline_volume = incidents.get(hour), (
            120 if 8 <= hour % 24 < 20 else 30
        )
        volume = {"outage": 0, "surge": 4}.get(incident, 1) * rng.binomialvariate(
            2 * baseline_volume
        )
        operations = operations_by_incident.get(incident, "cuuuuuud")
        lag_ms = 900_000 if incident == "delayed_delivery" else 900
        for _ in range(volume):
            source_ts_ms = MONDAY_MS + hour * 3_600_000 - rng.randrange(lag_ms)
            arrival_ts = MONDAY + hour * HOUR
            operation = rng.choice(operations)
            events.append(
                ("topic", len(events), 0, arrival_ts, b"", operation, source_ts_ms)
            )
    schema = """topic string, msg_offset bigint, msg_partition int, msg_ts timestamp_ntz,
        msg_value binary, __op string, __source_ts_ms bigint"""
    anomalies_df = traffic.detect_traffic_anomalies(
        traffic.build_hourly_profile(make_df(spark, events, schema))
    )
    expected = [
        (MONDAY + hour * HOUR, incident) for hour, incident in incidents.items()
    ]
    assert rows(anomalies_df.select("hour_start", "anomaly")) == expected
