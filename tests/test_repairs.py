"""Tests for jobs that drive data repairs, using hand-written expected rows and synthetic messages."""

from rowrelay.plans import history, quality, recovery, topics
from rowrelay.plans.inputs import ENVELOPES, KEY, REPLICA, WRAPPED
from rowrelay.sinks.keyed_table import KeyedTable
from tests.odd_tables import write_tables
from tests.support import event, make_message, rows, wrapped


def test_undo_deletes_only_customers_created_in_time_window(spark, tmp_path):
    edits = [wrapped(key, key, "edited", "u", ms=150) for key in (1, 2, 3, 4, 5)]
    other_events = [wrapped(6, 6, "new", "c", ms=150), wrapped(7, 3, "logged", ms=50)]
    other_events.append(wrapped(8, 4, "changed since", ms=250))
    replica = [
        (key, None, None, "stored", None, None, "r", "CUSTOMERS", ms, "false")
        for key, ms in ((2, 10), (3, 10), (5, None))
    ]
    write_tables(tmp_path, {WRAPPED: edits + other_events, REPLICA: replica})
    undo_df = history.undo_bulk_edit(spark, str(tmp_path), from_ms=100, length_ms=100)
    assert rows(undo_df.select(KEY, "restorable", "email", "__op", "__deleted")) == [
        (1, False, "edited", None, None),
        (2, True, "stored", "u", "false"),
        (3, True, "logged", "u", "false"),
        (5, True, "stored", "u", "false"),
        (6, True, "new", "d", "true"),
    ]


def test_delete_without_message_key_is_never_compacted(spark, tmp_path):
    def make_delete(offset: int, key: bytes | None) -> tuple:
        return make_message(
            offset, {"payload": event(offset, op="d", deleted="true")}, key=key
        )

    deletes = [
        make_delete(1, b"a"),
        make_delete(2, b"b"),
        make_delete(3, None),
        make_delete(3, None),
        make_delete(4, None),
    ]
    write_tables(
        tmp_path,
        {WRAPPED: [*deletes, make_message(5, None, key=b"a"), make_message(6, None)]},
    )
    result_df = quality.deletes_without_tombstones(spark, str(tmp_path)).select(
        KEY, "reason"
    )
    assert rows(result_df) == [
        (2, "no_tombstone"),
        (3, "no_message_key"),
        (4, "no_message_key"),
    ]


def test_recovery_applies_primary_key_change_and_revalidates(spark, tmp_path):
    key_change = {"op": "u", "before": event(1, "a"), "after": event(2, "b")}
    messages = [
        wrapped(0, 1, "a"),
        make_message(1, {"payload": key_change}),
        make_message(2, event(3, "mistyped", CREATED_AT="yesterday")),
        make_message(3, event(4, "bare")),
    ]
    write_tables(tmp_path, {WRAPPED: messages})
    result_df = recovery.recover_quarantined_messages(
        spark, str(tmp_path), f"{tmp_path}/work"
    )
    assert rows(result_df.select(KEY, "email")) == [(2, "b"), (4, "bare")]
    quarantine_df = KeyedTable(spark, f"{tmp_path}/work/quarantine").read()
    reasons = rows(quarantine_df.select("msg_offset", "reason"))
    assert reasons == [(1, "recovered"), (2, "wrong_shape"), (3, "recovered")]


def test_inferred_after_images_preserve_original_values(spark, tmp_path):
    after_images = [
        {"CREATED_AT": 1.5, "PHONE": [1, 2], "EMAIL": {"b": 1, "a": 2}},
        {"CREATED_AT": 1_740_960_000_123_456, "PHONE": ["x"]},
    ]
    envelopes = [
        make_message(offset, {"payload": {"after": image}})
        for offset, image in enumerate(after_images)
    ]
    write_tables(tmp_path, {ENVELOPES: envelopes})
    result_df = topics.inspect_inferred_after_images(spark, str(tmp_path))
    assert rows(result_df.select("CREATED_AT", "PHONE", "EMAIL")) == [
        ("1.5", "[1,2]", '{"b":1,"a":2}'),
        ("1740960000123456", '["x"]', None),
    ]
