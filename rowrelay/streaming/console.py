"""Monitor a stream by printing its batches and logging their sizes."""

import gzip
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.files import Location
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sinks.batch_log import BatchLog, BatchReport
from rowrelay.streaming.stream import Batch, Stream, cached

_CHARS_PER_PRINT = 1 << 20


def show_batch(batch: Batch, preview: int | None = None) -> None:
    """Print every row of a batch as a JSON line, without truncating values.

    Tasks write compressed lines to the batch's scratch folder, and the driver reads them back in
    fixed-size chunks. Memory use therefore does not grow with batch size, but all output still
    passes through the driver. If `preview` is set, print only that many rows, followed by the
    number of rows omitted.
    """
    print(f"Batch {batch.id}", flush=True)
    display_df = batch.rows if preview is None else batch.rows.limit(preview)
    json_df = display_df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    folder = batch.scratch.new_folder()
    json_df.write.text(folder.path, compression="gzip")
    for name in folder.names():
        if name.startswith("part-"):
            _print_compressed(folder / name)
    if preview is not None:
        print(
            f"({max(0, batch.rows.count() - preview)} more rows not shown)", flush=True
        )


def show_and_store(
    stream: Stream,
    path: str,
    stored_cols: Sequence[Column | str] = ("*",),
    hidden_cols: Sequence[str] = (),
    preview: int | None = None,
) -> AppendLog:
    """Print each batch without `hidden_cols`, and append its `stored_cols` to a log at `path`."""
    log = AppendLog(stream.spark, path, stream.rows.select(*stored_cols).schema)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            log.append(df.select(*stored_cols), batch.token)
            show_batch(batch.with_rows(df.drop(*hidden_cols)), preview)

    stream.for_each_batch(process_batch)
    return log


def count_rows(df: DataFrame) -> int:
    """Count the rows in a batch without reading any columns.

    For Parquet files, Spark sums the row counts in the footers. This is cheap per file and exact,
    whereas extrapolating from the partitions that finish before a timeout is unreliable under skew.
    """
    return df.select().count()


def log_batch_sizes(messages: Stream, log: BatchLog) -> None:
    """Log each batch's id, with its row count as `received`."""

    def process_batch(batch: Batch) -> None:
        row_count = count_rows(batch.rows)
        log.record(
            BatchReport(
                batch.token, batch.id, batch.label, "counted", received=row_count
            )
        )

    messages.select().for_each_batch(process_batch)


def _print_compressed(file: Location) -> None:
    with file.open() as compressed, gzip.open(
        compressed, "rt", encoding="utf-8", newline="\n"
    ) as reader:
        while chunk := reader.read(_CHARS_PER_PRINT):
            print(chunk, end="", flush=True)
