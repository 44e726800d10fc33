"""Helpers for processing Arrow text batches within a task, in slices of a few megabytes."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.columns import sanitize_text, unique_column_name

WHITESPACE = string.whitespace.encode()
_SLICE_BYTES = 2 << 20


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    output_col: str,
    data_type: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to batch slices of whole texts. Nulls are passed as empty strings.

    Each task has its own copy of ``func``, so it can cache state initialized on its first call.
    """

    @F.arrow_udf(data_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    # The explode stops Spark from inlining an upstream expression into the UDF call, which fails on nested lambdas.
    input_col = unique_column_name(df, "given_text")
    return (
        df.withColumn(input_col, F.explode(F.array(sanitize_text(text_col))))
        .withColumn(output_col, map_batch(input_col))
        .drop(input_col)
    )


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    return iter_runs(lengths_to_offsets(lengths)[:-1] // target_bytes)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def build_translation_table(separators: bytes, *, lower: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases A to Z."""
    uppercase = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


class TokenizedBatch(NamedTuple):
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        spaced: All words concatenated, each followed by one space.
        bounds: Start offset of each word in ``spaced``, followed by the length of ``spaced``.
        firsts: Index of each text's first word, followed by the total word count.
        origins: Byte offset of each word within its source text.
    """

    spaced: bytes
    bounds: np.ndarray
    firsts: np.ndarray
    origins: np.ndarray


def tokenize_batch(texts: pa.Array, table: bytes) -> TokenizedBatch:
    """Normalize ``texts`` with a table from ``build_translation_table`` and split them on spaces."""
    data, offsets = to_byte_buffers(texts)
    # Append a space to each text so that words do not merge across text boundaries.
    normalized = np.frombuffer(
        np.insert(data, offsets[1:], ord(" ")).tobytes().translate(table), np.uint8
    )
    offsets = offsets + np.arange(len(offsets))
    keep_mask = normalized != ord(" ")
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    keep_mask[ends] = True
    first_word_indices = np.searchsorted(starts, offsets)
    source_offsets = starts - np.repeat(offsets[:-1], np.diff(first_word_indices))
    return TokenizedBatch(
        normalized[keep_mask].tobytes(),
        lengths_to_offsets(ends - starts + 1),
        first_word_indices,
        source_offsets,
    )
