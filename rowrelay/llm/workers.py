"""Configure a Spark session for operators that run Python code on executors."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import rowrelay
from rowrelay.files import ManagedDirectory
from rowrelay.llm.arrays import find_runs, to_list
from rowrelay.scratch import get_shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if it is not configured.

    Tasks allocate several arrays proportional to the batch size, so it drives their memory usage.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        code_dir = ManagedDirectory(get_shared_folder(spark), "code-")
        archive = code_dir / f"{code_dir.name}.zip"
        archive.write_bytes(_zip_package(Path(rowrelay.__file__).parent))
        spark.sparkContext.addPyFile(archive.path)
        _prepared_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def release_memory() -> None:
    """Release unused Arrow pool memory, since Python workers are reused by later stages."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about `target_bytes` to fit the CPU cache."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_runs((np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes)[
        0
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of a partition as a tuple. The batches must not contain nulls."""
    for batch in batches:
        yield from zip(*map(to_list, batch.columns))
