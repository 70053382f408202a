"""Jobs for monitoring topic lag, load and skew, and for forecasting and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.model import POSITION_COLUMNS, SOURCE_MS
from rowrelay.operators import monitoring, traffic
from rowrelay.operators.deletion_risk import (
    build_deletion_features,
    score_deletion_risk,
)
from rowrelay.plans.inputs import (
    ARCHIVE,
    KEY,
    SAVED_OFFSETS,
    TOPIC_FORMATS,
    WRAPPED,
    JobWorkspace,
    customer_events,
    read_all_metadata,
    read_archive,
    read_customer_events,
)
from rowrelay.sources.tables import read_table, read_topic, read_topics
from rowrelay.streaming.aggregates import track_heavy_hitters
from rowrelay.streaming.console import log_batch_sizes
from rowrelay.streaming.stream import subscribe


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from source commit to the customer topic, per arrival hour.

    Returns the change count and the exact min, median, p95, p99 and max lag in milliseconds.
    A negative lag indicates clock skew.
    """
    return monitoring.compute_lag_percentiles(
        read_customer_events(spark, data_dir, [SOURCE_MS])
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delivery lag of every topic without a full sort.

    Returns a `lag_ms` for each topic and `permille` of 500, 900, 990 and 999.
    """
    return monitoring.estimate_lag_quantiles(read_all_metadata(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's backlog and validate its saved offsets before a restart.

    Returns the `pending` messages, their bytes and the oldest arrival per partition. The `status`
    is ok, no_position, unknown_partition, expired (before the retained offsets) or ahead (past them).
    """
    saved_offsets = read_table(spark, data_dir, SAVED_OFFSETS)
    return monitoring.compute_consumer_backlog(
        read_topic(spark, data_dir, WRAPPED), saved_offsets
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, redelivery and skew per topic partition, to check the partitioning.

    `deliveries` in excess of `messages` are duplicates. `load_ratio` is the partition's message
    count divided by the average across its topic's partitions.
    """
    return monitoring.partition_load(read_topics(spark, data_dir, TOPIC_FORMATS))


def hot_keys(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the `top` most frequently changed customers, the usual cause of partition skew.

    Each row has the customer's rank, number of `changes`, `traffic_share` and partition count.
    """
    return monitoring.get_top_changed_keys(
        read_customer_events(spark, data_dir, [KEY]), [KEY], top
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find customers that account for at least 0.5% of a stream's rows, using fixed-size state.

    `estimated_rows` is off by at most 0.1% of all rows, and no customer below 0.4% is reported.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED)
    events = subscribe(feed, workspace.checkpoint).transform(customer_events, [KEY])
    return track_heavy_hitters(
        events, KEY, workspace.path("report"), share=0.005, error=0.001
    ).read()


def approx_batch_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the row count of each daily batch of the customer topic from the progress log.

    Messages are not parsed, so the counts include duplicates and malformed messages.
    """
    workspace = JobWorkspace(spark, work_dir)
    batch_log = workspace.batch_log()
    feed = workspace.daily_feed(data_dir, POSITION_COLUMNS)
    log_batch_sizes(subscribe(feed, workspace.checkpoint), batch_log)
    return batch_log.read().selectExpr(
        "date(label) AS batch_day", "received AS estimated_rows"
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers changed per day, per trailing week and overall.

    Use the first two to size upserts and the last to size the table. Each is accurate to within a
    few percent.
    """
    return monitoring.estimate_distinct_keys(read_archive(spark, data_dir), KEY)


def compare_batch_intervals(
    spark: SparkSession, data_dir: str, minutes: tuple[int, ...] = (1, 10, 60, 1440)
) -> DataFrame:
    """Count the upserts that replication would make at each trigger interval, to help choose one.

    Longer intervals collapse more of a customer's changes into one write, at the cost of freshness.
    Returns the number of `batches`, their `upserts` and the `largest_batch`.
    """
    events = read_customer_events(spark, data_dir, [KEY])
    return monitoring.count_upserts_by_interval(events, [KEY], minutes)


def forecast_change_volume(
    spark: SparkSession, data_dir: str, start: date = date(2025, 2, 24)
) -> DataFrame:
    """Forecast hourly message volume for the week beginning at `start`, for capacity planning.

    The model fits daily and weekly seasonality on earlier hours only. Each hour's `forecast`
    is returned with the `actual` count for evaluation.
    """
    return traffic.forecast_volume(read_table(spark, data_dir, ARCHIVE), start)


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a topic's volume, operation mix, lag or error rate was anomalous.

    Each row names the `metric` and the `anomaly` it indicates, such as an outage, a bulk edit or
    a faulty producer, with the `observed` and `expected` values and a `score` in standard
    deviations.
    """
    return traffic.detect_traffic_anomalies(
        traffic.build_hourly_profile(read_all_metadata(spark, data_dir))
    )


def predict_customer_deletion(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 3)
) -> DataFrame:
    """Score every customer who was active at `cutoff` by their risk of being deleted after it.

    Keys divisible by five are held out of training for evaluation.
    """
    features = build_deletion_features(
        read_archive(spark, data_dir), KEY, ["email", "phone"], cutoff
    )
    return score_deletion_risk(features, KEY, held_out=F.col(KEY) % 5 == 0)
