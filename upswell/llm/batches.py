"""Utilities for passing text to Python workers in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import upswell

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices of about ``target_size``. Only a slice's last item can push it over the target."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices that each cover about ``target_bytes`` of a text array."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a text array's concatenated bytes, and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a few megabytes of text at a time. Inputs must be non-null."""
    make_importable(spark)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in text_slices(texts):
                yield func(texts[text_slice])

    return F.arrow_udf(apply_in_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package importable on the Python workers."""
    make_importable(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_importable(spark: SparkSession) -> None:
    """Add the library's path on the driver to the workers' ``PYTHONPATH``, for use from a checkout or a shared mount.

    On other clusters, the library must be installed on the executors or shipped with ``--py-files``.
    """
    env = spark.sparkContext.environment
    import_root = str(Path(upswell.__file__).parents[1])
    python_paths = [
        path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in python_paths:
        env["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])
