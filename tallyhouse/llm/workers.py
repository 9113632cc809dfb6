"""Utilities for processing Arrow batches in Spark Python workers with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20
_ROWS_PER_BATCH = 1024
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "5m"


def once_per_worker[Tool](factory: Callable[[], Tool]) -> Callable[[], Tool]:
    """Broadcast ``factory`` and return a getter that calls it lazily and caches the result across a worker's tasks."""
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_instance() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = pickle.loads(state["recipe"])()
        return state["tool"]

    return get_instance


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row is yielded intact as its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_chunks(rows.slice(0, len(rows) // 2), max_bytes)
        yield from iter_chunks(rows.slice(len(rows) // 2), max_bytes)
    elif len(rows):
        yield rows


def map_chunks(
    column: Column,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` in chunks using an Arrow UDF, returning a column of type ``return_type``.

    Spark's default batch size suits short rows. With full documents, the JVM and each chained Python worker would hold
    several copies of a 64 MB batch, so this sets a smaller batch size on the session unless one is already configured.
    The batch size does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SIZE_SETTING, None) is None:
        conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.array(func(chunk), arrow_type)
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(column)


def map_each_value(column: Column, func: Callable, return_type: str) -> Column:
    """Apply ``func`` to each value of ``column`` as a Python object, using :func:`map_chunks`."""
    return map_chunks(
        column, lambda chunk: list(map(func, chunk.to_pylist())), return_type
    )


def to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return pa.schema(to_arrow_type(DataType.fromDDL(ddl)))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow record batches as dictionaries."""
    for batch in batches:
        for chunk in iter_chunks(batch):
            yield from chunk.to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group row dictionaries into Arrow record batches to stream back to Spark."""
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the ``len(texts) + 1`` boundary offsets."""
    _, offsets_buf, data_buf = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buf, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and boundary offsets of a numeric list array, like :func:`flatten_bytes`."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and offsets. The inverse of :func:`flatten_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at zero and ending at their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel ``(range_indices, values)`` arrays, with one entry per integer in each range."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


class CharacterClasses:
    """Lazy lookup table from code points to class IDs that calls ``classify`` once per distinct character."""

    _UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.full(0x110000, self._UNSEEN, np.uint8)

    def __call__(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._table[codepoints]
        unseen = np.unique(codepoints[classes == self._UNSEEN])
        if not len(unseen):
            return classes
        self._table[unseen] = [self._classify(chr(codepoint)) for codepoint in unseen]
        return self._table[codepoints]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
