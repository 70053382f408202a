"""Jobs that remember earlier batches must store the same, wherever a crash interrupts them."""

import itertools
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from rowrelay.files import Location
from rowrelay.functions.clock import HOUR_MS
from rowrelay.model import PARTITION, POSITION_COLUMNS, TOPIC
from rowrelay.operators.changes import target_schema
from rowrelay.operators.routes import Route
from rowrelay.plans.inputs import CUSTOMER_EVENT_SCHEMA, KEY, customer_events
from rowrelay.plans.replication import mirror_changes
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.sources.replay import ReplayFeed
from rowrelay.sources.tables import union_all
from rowrelay.streaming import (
    aggregates,
    comparison,
    deduplication,
    intervals,
    merging,
    routing,
)
from rowrelay.streaming.stream import subscribe
from tests.odd_tables import EdgeCaseTables
from tests.support import to_multiset, make_feed


class Crash(Exception):
    """Stands for the end of the process."""


def parse_customer_events(messages):
    return messages.transform(customer_events)


def make_changes_and_mirror(messages, path):
    changes = messages.transform(mirror_changes)
    layout = Layout(target_schema(changes.rows), [KEY], POSITION_COLUMNS)
    return changes, KeyedTable.open_or_create(messages.spark, f"{path}-mirror", layout)


def drop_resent(messages, path):
    return deduplication.deduplicate_changes(
        parse_customer_events(messages), [KEY], ["email"], path
    ).read()


def suppress_unchanged(messages, path):
    return deduplication.suppress_unchanged(
        parse_customer_events(messages), [KEY], ["email"], path
    ).read()


def hourly_counts(messages, path):
    return aggregates.count_operations_hourly(
        parse_customer_events(messages), path
    ).read()


def heavy_keys(messages, path):
    return aggregates.track_heavy_hitters(
        parse_customer_events(messages), KEY, path, share=0.1, error=0.01
    ).read()


def totals(messages, path):
    measures = {"letters": F.length("email")}
    return aggregates.maintain_totals(
        *make_changes_and_mirror(messages, path), [KEY], measures, path
    ).read()


def change_feed(messages, path):
    return merging.publish_net_changes(
        *make_changes_and_mirror(messages, path), path
    ).read()


def bursts(messages, path):
    return intervals.maintain_sessions(
        parse_customer_events(messages), [KEY], HOUR_MS, path
    ).read()


def history(messages, path):
    return intervals.maintain_history(
        parse_customer_events(messages), [KEY], ["email"], path
    ).read()


def late_events(messages, path):
    log = routing.divert_late_events(parse_customer_events(messages), path, HOUR_MS)
    return log.read().select(*POSITION_COLUMNS, "timeliness", "watermark_ms")


def matches(messages, path):
    two_topics = parse_customer_events(messages).select(
        "*", F.expr(f"if({PARTITION} = 0, 'a', 'b') AS {TOPIC}")
    )
    return comparison.match_feeds(two_topics, "a", [KEY], 72 * HOUR_MS, path).read()


def routes(messages, path):
    logs = routing.route_by_table(
        messages, {"customers": Route("CUSTOMERS", CUSTOMER_EVENT_SCHEMA)}, path
    )
    return union_all(
        log.read().select(*POSITION_COLUMNS, F.lit(name)) for name, log in logs.items()
    )


JOBS = [
    drop_resent,
    suppress_unchanged,
    hourly_counts,
    heavy_keys,
    totals,
    change_feed,
    bursts,
    history,
    late_events,
    matches,
    routes,
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """What each job stores when left in peace, and when crashed once before every commit."""
    odd = EdgeCaseTables(seed=2)
    crashed = set()
    write_json = Location.write_json
    topic = odd.topic(200, odd.wrapped)
    batches = [[row for row in topic if row[0] % 2 == parity] for parity in (0, 1)]
    calm, crashing = (
        str(tmp_path_factory.mktemp(name)) for name in ("calm", "crashing")
    )

    def crash_once(place: str) -> None:
        if place.startswith(crashing) and place not in crashed:
            crashed.add(place)
            raise Crash(place)

    def unreliable_write(file: Location, record: dict) -> None:
        crash_once(file.path)
        write_json(file, record)

    def run(job, folder: str) -> tuple[Counter, int]:
        class UnreliableFeed(ReplayFeed):
            def batch_done(self, batch_id: int) -> None:
                crash_once(f"{folder}: end of batch {batch_id}")
                super().batch_done(batch_id)

        feed = make_feed(spark, *batches, kind=UnreliableFeed)
        for crashes in itertools.count():
            with suppress(Crash):
                result = job(subscribe(feed, f"{folder}/checkpoint"), f"{folder}/state")
                return to_multiset(result.columns, result.collect()), crashes

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Location, "write_json", unreliable_write)
        return {
            job: [
                pool.submit(run, job, f"{folder}/{job.__name__}")
                for folder in (calm, crashing)
            ]
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_a_crash_before_each_commit_changes_nothing(outcomes, job):
    (expected, _), (found, crashes) = (outcome.result() for outcome in outcomes[job])
    assert found == expected
    assert expected and crashes >= 5
