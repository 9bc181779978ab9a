"""Utilities for running NumPy and Arrow code on executors in size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import qavault
from qavault.functions.columns import ColumnOrName, as_column
from qavault.runtime import new_scratch_path
from qavault.sources.files import HadoopFiles

# Maximum text bytes or list items per slice. A single value above the limit is not split.
SLICE_SIZE = 2**20

# Spark's size limit for Arrow batches sent to a worker; several copies of a batch are in memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "3m"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors, and set a small Arrow batch size if none is set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(qavault.__file__).parent
    with _ship_lock:
        # If the library was imported from an archive, --py-files has already distributed it.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        HadoopFiles(spark).create(path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_SIZE`` bytes or list items each."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliced_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Wrap ``function`` in an Arrow UDF that calls it once per slice from :func:`iter_slices`."""
    prepare_workers(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (
                function(values[row_slice]) for row_slice in iter_slices(values)
            )

    # Mark as nondeterministic so the optimizer does not copy the call into filters on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def map_slices(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``function``, which returns a dict of arrays, over batch slices sized by ``column``."""
    prepare_workers(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(function(batch[row_slice]))
                for row_slice in iter_slices(batch[column])
            )

    return df.mapInArrow(apply_to_slices, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, inverting :func:`as_lists`. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def as_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like :func:`as_lists`, but encode each list as binary, which Spark transfers much faster."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, inverting :func:`as_blobs`."""
    values = np.frombuffer(b"".join(to_python_list(blobs)), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(blobs).to_numpy()) // values.itemsize,
    )


def to_python_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
