"""Historical and point-in-time jobs over the change archive and the envelope topic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.binary import key_decode_status
from rowrelay.functions.clock import HOUR_MS, midnight_ms
from rowrelay.model import (
    DELETED,
    OP,
    POSITION_COLUMNS,
    SOURCE_MS,
    UPDATE,
    VARIABLE_DECIMAL,
)
from rowrelay.operators import changes, history
from rowrelay.operators.graph import resolve_key_chains
from rowrelay.operators.keys import decode_struct_key, with_key_from_sql
from rowrelay.operators.maintenance import erase_deleted
from rowrelay.operators.parsing import AFTER, BEFORE, parse_envelopes
from rowrelay.operators.reconcile import to_change_events
from rowrelay.plans.inputs import (
    ARCHIVE,
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    CUSTOMER_ROW_SCHEMA,
    ENCODED_KEY,
    ENVELOPES,
    KEY,
    REPLICA,
    REPLICA_COLUMNS,
    JobWorkspace,
    read_archive,
    read_customer_events,
    read_customer_images,
)
from rowrelay.scratch import write_table
from rowrelay.sources.tables import (
    read_table,
    read_topic,
    repartition_if_small,
    union_all,
)

AS_OF_DATES = tuple(date(2025, 1, 13) + timedelta(weeks=week) for week in range(8))
BULK_EDIT_START_MS = midnight_ms(date(2025, 3, 8)) + 11 * HOUR_MS
PII_COLUMNS = ("first_name", "last_name", "email", "phone")


def decode_archive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each archived row's key to an integer, or report why it cannot be decoded.

    `key_status` is ok, missing, empty or overflow. The decoder stays registered in the session as
    the SQL function `decode_key`.
    """
    decoded = with_key_from_sql(read_table(spark, data_dir, ARCHIVE), "id", KEY)
    status = key_decode_status(F.col("id.value"), F.col(KEY))
    return decoded.select(*POSITION_COLUMNS, KEY, status.alias("key_status"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to the latest row per key, as replicating it would.

    Rows are ordered by log position, so the latest can be a delete or a late-arriving change. Rows
    without a key are dropped.
    """
    keyed_events = changes.keyed_only(read_archive(spark, data_dir), [KEY])
    return changes.latest_per_key(
        keyed_events.select(*REPLICA_COLUMNS, *POSITION_COLUMNS), [KEY]
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with one validity interval per customer version.

    The table supports point-in-time joins from fact tables. Versions are numbered from 1 and are
    valid from `valid_from_ms` up to `valid_to_ms` in source time.
    """
    versions = history.build_version_history(
        read_archive(spark, data_dir), [KEY], BUSINESS_COLUMNS
    )
    return write_table(versions, JobWorkspace(spark).path("history"))


def table_as_of(
    spark: SparkSession, data_dir: str, days: tuple[date, ...] = AS_OF_DATES
) -> DataFrame:
    """Return a snapshot of the source's active customers at the start of each of `days`.

    The `as_of` column identifies the snapshot. Changes are applied by source time, so late-arriving
    changes are reflected in the correct snapshots.
    """
    return history.get_rows_as_of(
        read_archive(spark, data_dir), [KEY], BUSINESS_COLUMNS, days
    )


def undo_bulk_edit(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = BULK_EDIT_START_MS,
    length_ms: int = HOUR_MS,
) -> DataFrame:
    """Generate the change events that roll back all edits in a source-time window.

    Applied to a replica or the source, they restore overwritten and deleted customers from the
    stored replica, the archive and the topic, and delete only those created in the window.
    Customers modified after the window are skipped. A customer with no recorded prior version is
    reported as not `restorable`, with a null operation and delete flag.
    """
    columns = [*REPLICA_COLUMNS, *POSITION_COLUMNS]
    archive_events = read_archive(spark, data_dir)
    topic_events = read_customer_events(spark, data_dir)
    # Treat a replica row without a source time as older than any change.
    replica = read_table(spark, data_dir, REPLICA).fillna({SOURCE_MS: -(2**63)})
    prior_rows = replica.filter(F.col(SOURCE_MS) < from_ms)
    change_log = union_all(
        [archive_events.select(*columns), topic_events.select(*columns), prior_rows]
    )
    diff = history.compute_rollback_diff(
        change_log, [KEY], BUSINESS_COLUMNS, from_ms, from_ms + length_ms
    )
    events = to_change_events(diff, [KEY, "restorable"], BUSINESS_COLUMNS)
    return events.withColumns(
        {c: F.expr(f"if(restorable, {c}, NULL)") for c in (OP, DELETED)}
    )


def daily_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replica growth as of the end of each arrival day, to plan storage and purges.

    Returns the day's `new_keys`, the cumulative `stored_rows`, and the `live_rows` among them.
    """
    return history.compute_daily_growth(read_archive(spark, data_dir), [KEY])


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail of the old and new values in every update.

    Each row has the envelope's position, key and source time, the `field_name`, and its `old_value`
    and `new_value` as strings. No-op updates produce no rows.
    """
    envelopes = parse_envelopes(
        repartition_if_small(read_topic(spark, data_dir, ENVELOPES)),
        CUSTOMER_ROW_SCHEMA,
    )
    field_changes = history.extract_field_changes(envelopes, BUSINESS_FIELDS).select(
        *POSITION_COLUMNS,
        "field_name",
        decode_struct_key(F.col(AFTER)[ENCODED_KEY], VARIABLE_DECIMAL).alias(KEY),
        "old_value",
        "new_value",
        F.col(SOURCE_MS).alias("source_ms"),
    )
    return changes.each_position_once(field_changes)


def resolve_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change to the customer's final id.

    References to an `old_id` can be remapped to its `final_id`, regardless of the number of `hops`.
    """
    updates = read_customer_images(spark, data_dir, fields=[]).filter(
        F.col(OP) == UPDATE
    )
    ids = updates.selectExpr(
        *POSITION_COLUMNS, f"{BEFORE}.{KEY} AS old_id", f"{AFTER}.{KEY} AS new_id"
    )
    return resolve_key_chains(ids.filter("old_id != new_id"))


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive with the PII of currently deleted customers erased.

    This propagates source deletes through the full history while preserving change counts. Affected
    rows are flagged `erased`. Customers recreated after a delete are not affected.
    """
    redacted = erase_deleted(read_archive(spark, data_dir), [KEY], PII_COLUMNS)
    output = write_table(redacted, JobWorkspace(spark).path("archive"))
    return output.select(
        *POSITION_COLUMNS, KEY, *BUSINESS_COLUMNS, OP, DELETED, "erased"
    )
