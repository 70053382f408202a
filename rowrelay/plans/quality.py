"""Data quality checks that detect replication errors in the change logs and the replica."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.rows import is_deleted
from rowrelay.model import DELETED, OP, POSITION_COLUMNS, SOURCE_MS
from rowrelay.operators import audits, reconcile, topic_audits
from rowrelay.operators.changes import keyed_only, latest_per_key
from rowrelay.operators.graph import group_linked_rows
from rowrelay.plans.inputs import (
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    ENCODED_KEY,
    EXTRACT_MS,
    KEY,
    REPLICA,
    read_archive,
    read_customer_events,
    read_customer_images,
    read_extract,
)
from rowrelay.sources.tables import read_table


def compare_delete_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare which events pass the operation filter and the delete-flag filter.

    Use it to choose between the two ways of filtering out deletes. Returns each observed pair of
    operation and flag, its number of `messages`, and the result of each filter.
    """
    return audits.delete_filter_verdicts(
        read_customer_events(spark, data_dir, [OP, DELETED])
    )


def undeleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted customers that still appear active in a replica that filters out deletes.

    Returns the email that such a replica still holds, the `kept_offset` that it came from, and the
    offset and source time of the missed delete.
    """
    events = read_customer_events(spark, data_dir, [KEY, "email", SOURCE_MS, DELETED])
    return audits.undeleted_rows(events, [KEY], ["email"])


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct source ids that decode to the same key and overwrite each other in the replica.

    Key decoding ignores sign and scale. Returns each `signed_value` and `id_scale` that maps to a
    colliding key, with its number of `changes` and its `last_offset`.
    """
    return audits.find_key_collisions(read_archive(spark, data_dir), "id", KEY)


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation sequences in the archive, caused by lost, resent or reordered changes.

    Returns each offending change with its key's `previous_op`. The `violation` is create_on_live,
    change_after_delete or change_before_create.
    """
    return audits.find_lifecycle_violations(read_archive(spark, data_dir), [KEY])


def broken_image_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose before image does not match the customer's previous after image.

    A mismatch means that an intermediate change was lost or delayed. Returns both positions and the
    number of `differing_fields`.
    """
    envelopes = read_customer_images(spark, data_dir, BUSINESS_FIELDS)
    return audits.find_before_image_mismatches(envelopes, [KEY], BUSINESS_COLUMNS)


def stale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order changes that arrived after a newer change to the same key.

    `behind_ms` is the gap in source time. If `is_last` is true, a replica that applies changes in
    arrival order is left with stale values.
    """
    return audits.find_out_of_order_changes(
        read_customer_events(spark, data_dir, [KEY, SOURCE_MS]), [KEY]
    )


def keys_split_over_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose changes span multiple partitions and so may be applied out of order.

    Returns each customer's `home_partition`, how many of their `changes` went to other partitions
    (`strays`), and whether the latest is among those. If many customers are affected, replicate in
    source-time order.
    """
    return topic_audits.find_multi_partition_keys(
        read_customer_events(spark, data_dir, [KEY, SOURCE_MS]), [KEY]
    )


def mismatched_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose message key is missing, is malformed or belongs to another customer.

    Run this before compacting a topic, since compaction relies on message keys. Returns each
    change's position, both keys and the `problem`.
    """
    events = read_customer_events(spark, data_dir, [KEY])
    return topic_audits.find_mismatched_keys(events, ENCODED_KEY, KEY)


def deletes_without_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes with no subsequent tombstone, whose keys log compaction will never remove.

    Returns the position, key and arrival time of each, so that the missing tombstones can be sent.
    """
    events = read_customer_events(spark, data_dir, [KEY, DELETED])
    return topic_audits.find_retained_deletes(events, [KEY])


def reconcile_with_source(
    spark: SparkSession, data_dir: str, extract_ms: int = EXTRACT_MS
) -> DataFrame:
    """Roll the replica forward to the time of the source extract and report the differences.

    This detects changes that no message captured. A key's `finding` is missing (not in the replica),
    extra (only in the replica) or different, in which case `differing` lists the columns.
    """
    columns = [KEY, *BUSINESS_COLUMNS, DELETED]
    events = read_customer_events(spark, data_dir, [*columns, SOURCE_MS])
    prior_events = keyed_only(events, [KEY]).filter(F.col(SOURCE_MS) < extract_ms)
    # Replica rows have no log position, so any event for the same key takes precedence.
    replica = read_table(spark, data_dir, REPLICA).select(*columns)
    combined = prior_events.select(*columns, *POSITION_COLUMNS).unionByName(
        replica, allowMissingColumns=True
    )
    differences = _diff_against_export(latest_per_key(combined, [KEY]), data_dir)
    return reconcile.to_reconciliation_report(differences, [KEY], BUSINESS_COLUMNS)


def diff_extract_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate change events that sync the replica to the extract when the change log is lost.

    Emits one create, update or delete for each key that differs, which avoids a full reload of the
    replica.
    """
    differences = _diff_against_export(read_table(spark, data_dir, REPLICA), data_dir)
    return reconcile.to_change_events(differences, [KEY], BUSINESS_COLUMNS)


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active customers that are linked, directly or transitively, by a shared email or phone.

    A group is likely to be one person who signed up repeatedly. Emails are trimmed and
    ASCII-lowercased before matching, and phones are reduced to their digits. Returns every active
    key with its `group_id` (the minimum key in the group) and `group_size`.
    """
    match_keys = {
        "email": F.translate(
            F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
        ),
        "phone": F.regexp_replace("phone", "[^0-9]+", ""),
    }
    return group_linked_rows(
        read_table(spark, data_dir, REPLICA).filter(~is_deleted()), KEY, match_keys
    )


def _diff_against_export(replica: DataFrame, data_dir: str) -> DataFrame:
    extract = read_extract(replica.sparkSession, data_dir)
    return reconcile.diff_tables(
        replica.filter(~is_deleted()), extract, [KEY], BUSINESS_COLUMNS
    )
