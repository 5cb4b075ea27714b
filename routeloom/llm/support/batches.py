"""Running numpy code on the executors, in Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import routeloom
from routeloom.storage.scratch import Scratch

# Arrays over this much text stay in the processor's cache.
SLICE_BYTES = 1 << 18
# A batch exists several times over outside the JVM's heap, so Spark's default costs an executor hundreds of megabytes.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Keep the batches sent to Python small, unless the session says otherwise, and make this library importable."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        _ship_library(spark)
        _prepared_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    package = Path(routeloom.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    target = Scratch(spark).location / "routeloom_modules.zip"
    file_system, path = target.resolve()
    stream = file_system.create(path, False)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target.qualified_uri())


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame, work: Callable[..., Iterable[dict | list]], schema: str, *arguments
) -> DataFrame:
    """Run `work(batches, *arguments)` on every partition. It yields dicts of columns, or lists of row tuples."""
    prepare_executors(rows.sparkSession)
    fields = ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in work(batches, *arguments):
            if result:
                columns = (
                    result
                    if isinstance(result, dict)
                    else dict(zip(fields.names, zip(*result)))
                )
                yield pa.RecordBatch.from_pydict(columns, fields)
        # The worker process outlives the task.
        pa.default_memory_pool().release_unused()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def iter_batches(rows: Iterator[tuple], size: int = 4096) -> Iterator[list]:
    while batch := list(islice(rows, size)):
        yield batch


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a slice has at most `size` bytes in `column`, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, end in runs((np.cumsum(lengths) - lengths) // size):
            yield batch.slice(start, end - start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal values."""
    if len(values):
        cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        yield from zip([0, *cuts], [*cuts, len(values)])


def decode_utf8(column: pa.Array) -> list[str]:
    """The texts of a binary column without nulls. Bytes that are not UTF-8 become replacement characters."""
    return [
        text.decode(errors="replace") for text in column.to_numpy(zero_copy_only=False)
    ]


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column end to end, without a copy, and the bounds between them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `values` between `bounds` as a binary column."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions
