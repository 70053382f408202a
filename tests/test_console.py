"""Inspecting a topic prints every row, even when a partition is too large to collect."""

import json
import random
from contextlib import contextmanager

from rowrelay.files import Location
from rowrelay.plans import topics
from rowrelay.plans.inputs import ENVELOPES, WRAPPED
from rowrelay.scratch import Scratch
from rowrelay.streaming.console import show_batch
from rowrelay.streaming.stream import Batch
from tests.odd_tables import write_tables
from tests.support import encode_variable_decimal, make_message, rows, wrapped

# A long synthetic value with line breaks and UTF-8 characters of one to four bytes.
LONG_TEXT = "Zoë\r\n 😀 " * 500


@contextmanager
def results_limited_to(spark, size: str):
    """Temporarily make Spark fail any job whose total task result size exceeds `size`."""
    conf = spark.sparkContext._jsc.sc().conf()
    conf_key = "spark.driver.maxResultSize"
    original_size = conf.get(conf_key, "1g")
    conf.set(conf_key, size)
    try:
        yield
    finally:
        conf.set(conf_key, original_size)


def parse_printed_rows(capsys) -> list[dict]:
    return [
        json.loads(line)
        for line in capsys.readouterr().out.split("\n")
        if line[:1] == "{"
    ]


def test_topic_exceeding_max_result_size_is_printed_in_full(spark, tmp_path, capsys):
    expected = [(n, f"{n}{LONG_TEXT}") for n in range(900)]
    write_tables(tmp_path, {WRAPPED: [wrapped(n, n, email) for n, email in expected]})
    with results_limited_to(spark, "512k"):
        result_df = topics.inspect_topic(spark, str(tmp_path))
    assert (
        sorted((row["ID_numeric"], row["EMAIL"]) for row in parse_printed_rows(capsys))
        == expected
    )
    assert rows(result_df.select("ID_numeric", "EMAIL")) == expected


def test_after_images_exceeding_max_result_size_are_printed_with_all_inferred_fields(
    spark, tmp_path, capsys
):
    expected = [(n, f"{n}{LONG_TEXT}") for n in range(900)]
    after_images = [
        {"ID": encode_variable_decimal(n), "REMARK": remark} for n, remark in expected
    ]
    envelopes = [
        make_message(n, {"payload": {"after": image}})
        for n, image in enumerate(after_images)
    ]
    write_tables(tmp_path, {ENVELOPES: envelopes})
    with results_limited_to(spark, "512k"):
        result_df = topics.inspect_inferred_after_images(spark, str(tmp_path))
    assert (
        sorted((row["ID_numeric"], row["REMARK"]) for row in parse_printed_rows(capsys))
        == expected
    )
    assert rows(result_df.select("msg_offset", "ID_numeric")) == [
        (n, n) for n in range(900)
    ]


def test_show_batch_preserves_partition_order_and_skips_empty_partitions(spark, capsys):
    df = spark.range(0, 120, numPartitions=12).filter("id >= 20")
    with Scratch(spark) as scratch:
        show_batch(Batch(df, 0, "first", None, scratch))
        show_batch(Batch(df.limit(0), 1, "second", None, scratch))
    expected_lines = [
        "Batch 0",
        *(f'{{"id":{n}}}' for n in range(20, 120)),
        "Batch 1",
        "",
    ]
    assert capsys.readouterr().out.split("\n") == expected_lines


def test_binary_file_can_be_read_in_chunks(spark, tmp_path):
    content = random.Random(0).randbytes(3_000_000)
    (tmp_path / "file").write_bytes(content)
    with Location(spark, f"{tmp_path}/file").open() as file:
        assert b"".join(iter(lambda: file.read(70_000), b"")) == content
