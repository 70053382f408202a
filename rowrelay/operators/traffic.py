"""Model a feed's hourly seasonality to forecast message volume and detect anomalies.

Messages are aggregated to one row per hour in a single pass, so the cost of all later steps depends
on the time range rather than the message volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.clock import hour_start, lag_ms
from rowrelay.model import (
    ARRIVAL_TS,
    CREATE,
    DELETE,
    OP,
    POSITION_COLUMNS,
    READ,
    SOURCE_MS,
    TOPIC,
    UPDATE,
    VALUE,
)
from rowrelay.operators.changes import count_messages, each_position_once
from rowrelay.scratch import Scratch

HOURS_PER_WEEK = 168

# Monitored shares of hourly messages: metric name -> (SQL predicate, anomaly type if too high).
_SHARE_METRICS = {
    "create_share": (f"{OP} = '{CREATE}'", "bulk_insert"),
    "update_share": (f"{OP} = '{UPDATE}'", "bulk_edit"),
    "delete_share": (f"{OP} = '{DELETE}'", "bulk_delete"),
    "read_share": (f"{OP} = '{READ}'", "snapshot"),
    "error_share": ("unreadable", "faulty_producer"),
}


def forecast_volume(
    messages: DataFrame, start: date, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return hourly `forecast` and `actual` counts for `horizon_hours` from midnight of `start`.

    Trains only on earlier hours. Outliers (spikes and outages) are first replaced by the median for
    their hour of the week. The model is a day-of-week level times an hour-of-day profile, weighted
    towards each hour-of-week mean to the extent that they differ beyond noise, times a linear trend.
    """
    origin = f"TIMESTAMP_NTZ '{start} 00:00:00'"
    hourly_counts = count_messages(
        messages.withColumn("hour", hour_start(F.col(ARRIVAL_TS))), ["hour"]
    )
    # t is the offset in hours from the forecast origin, so training rows have t < 0.
    actuals = hourly_counts.selectExpr(
        f"(hour - {origin}) DIV INTERVAL 1 HOUR AS t", "messages AS actual"
    )
    actuals, min_t = Scratch(messages.sparkSession).keep_measured(actuals, F.min("t"))
    series = (
        messages.sparkSession.range(min(min_t or 0, 0), horizon_hours)
        .toDF("t")
        .join(actuals, "t", "left")
        .selectExpr(
            "t", "coalesce(actual, 0) AS actual", f"pmod(t, {HOURS_PER_WEEK}) AS slot"
        )
    )
    model_exprs = {
        "weeks": f"count_if(t < 0) OVER () / {HOURS_PER_WEEK}",
        "usual": "median(if(t < 0, actual, NULL)) OVER (PARTITION BY slot)",
        "seen": """CASE WHEN t >= 0 THEN NULL
            WHEN abs(actual - usual) > 4 * sqrt(usual + 1) + usual / 4 THEN usual
            ELSE actual END""",
        "own": "avg(seen) OVER (PARTITION BY slot)",
        "pooled": """try_divide(avg(seen) OVER (PARTITION BY slot DIV 24)
            * avg(seen) OVER (PARTITION BY pmod(slot, 24)), avg(seen) OVER ())""",
        "noise": "avg(pow(seen - own, 2)) OVER () / greatest(weeks - 1, 1)",
        "trust": "greatest(0, 1 - try_divide(noise, avg(pow(own - pooled, 2)) OVER ()))",
        "rhythm": "coalesce(pooled + trust * (own - pooled), 0)",
        # Fit the trend within each hour of the week so that seasonality is not mistaken for trend.
        "drift": "rhythm * (t - avg(if(t < 0, t, NULL)) OVER (PARTITION BY slot))",
        "slope": "regr_slope(seen - own, drift) OVER ()",
        "evidence": "regr_r2(seen - own, drift) OVER () * count(seen) OVER ()",
        "trend": "if(weeks >= 3 AND evidence > 4, slope * drift * (1 - 4 / evidence), 0)",
    }
    for name, expr in model_exprs.items():
        series = series.withColumn(name, F.expr(expr))
    return series.filter("t >= 0").selectExpr(
        f"{origin} + make_dt_interval(0, int(t)) AS hour_start",
        "actual",
        "greatest(0D, rhythm + coalesce(trend, 0)) AS forecast",
    )


def build_hourly_profile(events: DataFrame) -> DataFrame:
    """Aggregate the message count, share metric counts and median lag per topic and hour."""
    is_malformed = F.expr(
        f"{VALUE} IS NOT NULL AND ({OP} IS NULL OR {SOURCE_MS} IS NULL)"
    )
    deduplicated = each_position_once(
        events.select(
            TOPIC,
            *POSITION_COLUMNS,
            ARRIVAL_TS,
            OP,
            SOURCE_MS,
            is_malformed.alias("unreadable"),
        )
    )
    arrival_ts = F.col(ARRIVAL_TS)
    return deduplicated.groupBy(TOPIC, hour_start(arrival_ts).alias("hour_start")).agg(
        F.expr("count(*) AS messages"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, (predicate, _) in _SHARE_METRICS.items()
        ),
        F.percentile_approx(lag_ms(arrival_ts, F.col(SOURCE_MS)), 0.5, 1000).alias(
            "lag_ms"
        ),
    )


def detect_traffic_anomalies(profile: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Find hours in which a metric is at least `threshold` standard deviations from its baseline.

    `profile` is the output of `build_hourly_profile`. Baselines use per-topic medians, so incidents
    do not skew them. Each deviation is scaled first by sampling noise, to avoid false positives in
    low-volume hours, and then by the topic's dispersion, to avoid them in high-volume topics.
    Returns topic, hour_start, metric, anomaly, observed, expected and a signed score.
    """
    topic_window = f"OVER (PARTITION BY {TOPIC})"
    hour_window = f"OVER (PARTITION BY {TOPIC}, hour(hour_start))"
    day_type_window = f"OVER (PARTITION BY {TOPIC}, weekday(hour_start) >= 5)"
    baseline_exprs = {
        "hour_level": f"median(messages) {hour_window}",
        "day_level": f"median((messages + 1) / (hour_level + 1)) {day_type_window}",
        "usual_messages": f"day_level * median(messages / day_level) {hour_window}",
        "usual_lag": f"median(lag_ms) {topic_window}",
    }
    hourly_stats = _fill_missing_hours(profile)
    for name, expr in baseline_exprs.items():
        hourly_stats = hourly_stats.withColumn(name, F.expr(expr))
    hourly_stats = hourly_stats.withColumns(
        {
            f"usual_{n}": F.expr(f"median(try_divide({n}, messages)) {topic_window}")
            for n in _SHARE_METRICS
        }
    )

    # Variance-stabilizing transforms: square root for counts, arcsine for shares and log for lags.
    metrics = [
        _metric_struct(
            "messages",
            """CASE WHEN messages > usual_messages THEN 'surge'
                WHEN messages = 0 THEN 'outage' ELSE 'slump' END""",
            "messages",
            "usual_messages",
            "2 * (sqrt(messages) - sqrt(usual_messages))",
        ),
        _metric_struct(
            "median_lag_ms",
            "'delayed_delivery'",
            "lag_ms",
            "usual_lag",
            "least(sqrt(messages) / 4, 3) * ln((abs(lag_ms) + 1000) / (abs(usual_lag) + 1000))",
        ),
    ]
    for name, (_, anomaly) in _SHARE_METRICS.items():
        share = f"try_divide({name}, messages)"
        deviation = (
            f"2 * sqrt(messages) * (asin(sqrt({share})) - asin(sqrt(usual_{name})))"
        )
        metrics.append(
            _metric_struct(name, f"'{anomaly}'", share, f"usual_{name}", deviation)
        )

    # The factor 1.4826 converts a median absolute deviation to a standard deviation.
    robust_stddev = (
        f"1.4826 * median(abs(deviation)) OVER (PARTITION BY {TOPIC}, metric)"
    )
    return (
        hourly_stats.select(TOPIC, "hour_start", F.inline(F.array(*metrics)))
        .withColumn("score", F.expr(f"deviation / greatest(1, {robust_stddev})"))
        .filter(
            f"score >= {threshold} OR (metric = 'messages' AND score <= -{threshold})"
        )
        .drop("deviation")
    )


def _metric_struct(
    name: str, anomaly: str, observed: str, expected: str, deviation: str
) -> Column:
    return F.expr(
        f"""struct('{name}' AS metric, {anomaly} AS anomaly, double({observed}) AS observed,
            double({expected}) AS expected, double({deviation}) AS deviation)"""
    )


def _fill_missing_hours(profile: DataFrame) -> DataFrame:
    """Zero-fill missing hours, from each topic's first hour to the last hour across all topics."""
    fill_end = f"""coalesce(
        lead(hour_start) OVER (PARTITION BY {TOPIC} ORDER BY hour_start) - INTERVAL 1 HOUR,
        max(hour_start) OVER ())"""
    count_exprs = [
        f"if(hour = hour_start, {name}, 0) AS {name}"
        for name in ("messages", *_SHARE_METRICS)
    ]
    return (
        profile.withColumn("until", F.expr(fill_end))
        .withColumn(
            "hour", F.expr("explode(sequence(hour_start, until, INTERVAL 1 HOUR))")
        )
        .selectExpr(
            TOPIC,
            "hour AS hour_start",
            *count_exprs,
            "if(hour = hour_start, lag_ms, NULL) AS lag_ms",
        )
    )
