"""Harmonic bin packing of tokenized documents into training sequences.

Size class k covers lengths above 1/(k+1) and up to 1/k of the capacity, so any k of its chunks form a sequence. Each
task packs its input as a stream, with no shuffle and only one open sequence per class. See Lee and Lee, "A Simple
On-Line Bin-Packing Algorithm", 1985.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, count, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotwatch.llm.batches import iter_batch_slices
from depotwatch.llm.columns import sanitize_text
from depotwatch.llm.vocabularies import ID_TYPE, Encoder, vocabulary_path

_ID_BYTES = ID_TYPE.itemsize
_SLICE_BYTES = 8 << 20
_TOKENS_PER_BATCH = 1 << 20


class _Chunk(NamedTuple):
    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    classes: int = 32,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the texts, append ``end_id`` to each and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a unique ``sequence_id``, its ``length``, its ``ids`` as little-endian 32-bit integers
    and its ``pieces`` (``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``offset`` in the sequence).
    ``ids`` is padded to ``capacity`` with ``end_id``, unless ``length`` is a power of two.

    A document of any length is split into full sequences and a remainder. The remainder is split further only while it
    would leave more than ``capacity / classes`` tokens of its slot unused, so more ``classes`` mean less padding but
    more splits.

    A null text is treated as empty and yields only ``end_id``. Every row is packed, including duplicates and rows with
    a null key. Empty input yields no sequences, and other columns are ignored. Which chunks share a sequence depends on
    the input partitioning. ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    if not 1 <= classes <= capacity:
        raise ValueError("classes must lie between 1 and capacity")
    tokenizer_path = tokenizer_file or vocabulary_path("byte_bpe_50k.json")
    # Sequence ids start at each partition's first row id, which allows 2**33 per partition without collisions.
    texts = docs.select(
        F.col(key).alias("doc_id"),
        sanitize_text(text).alias("text"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    schema = StructType.fromDDL(
        "sequence_id BIGINT, length BIGINT, ids BINARY, pieces ARRAY<STRUCT<"
        f"doc_id: {texts.dtypes[0][1]}, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
    )
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        chunks = _pieces(
            chain([first_batch], batches),
            Encoder(tokenizer_path),
            eos_bytes,
            capacity,
            classes,
        )
        indexed_sequences = zip(
            count(first_batch["row_id"][0].as_py()),
            _pack_chunks(chunks, capacity, classes),
        )
        rows = (
            _sequence_row(sequence_id, sequence, capacity, eos_bytes)
            for sequence_id, sequence in indexed_sequences
        )
        del first_batch
        while batch := list(islice(rows, 1 + _TOKENS_PER_BATCH // capacity)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return texts.mapInArrow(pack_partition, schema)


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its fields, ``sequence_id`` and slice of ``ids``."""
    chunks = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return chunks.withColumn(
        "ids",
        F.substring(
            "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
        ),
    )


def compute_chunk_lengths(n_tokens: int, capacity: int, classes: int) -> Iterator[int]:
    """Yield a document's chunk lengths so that no chunk wastes more than ``capacity / classes`` tokens of its slot."""
    while n_tokens:
        length = min(n_tokens, capacity)
        size_class = _size_class(length, capacity, classes)
        if capacity // size_class - length > capacity // classes:
            length = capacity // (size_class + 1)
        yield length
        n_tokens -= length


def _size_class(length: int, capacity: int, classes: int) -> int:
    return min(capacity // length, classes)


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_bytes: bytes,
    capacity: int,
    classes: int,
) -> Iterator[_Chunk]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES)
    ):
        for doc_id, encoded in zip(
            docs["doc_id"].to_pylist(), encoder.encode(docs["text"]), strict=True
        ):
            ids, start = encoded + eos_bytes, 0
            n_tokens = len(ids) // _ID_BYTES
            for length in compute_chunk_lengths(n_tokens, capacity, classes):
                yield _Chunk(
                    doc_id,
                    start,
                    length,
                    n_tokens,
                    ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
                )
                start += length


def _pack_chunks(
    chunks: Iterable[_Chunk], capacity: int, classes: int
) -> Iterator[list[_Chunk]]:
    """Emit a sequence of size class k once it has k chunks. Pack any leftover chunks using first-fit decreasing."""
    open_sequences: dict[int, list[_Chunk]] = {}
    for chunk in chunks:
        size_class = _size_class(chunk.length, capacity, classes)
        open_sequences.setdefault(size_class, []).append(chunk)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    pending = sorted(
        chain.from_iterable(open_sequences.values()), key=lambda chunk: -chunk.length
    )
    while pending:
        sequence = []
        overflow = []
        remaining_capacity = capacity
        for chunk in pending:
            if chunk.length <= remaining_capacity:
                sequence.append(chunk)
                remaining_capacity -= chunk.length
            else:
                overflow.append(chunk)
        yield sequence
        pending = overflow


def _sequence_row(
    sequence_id: int, chunks: list[_Chunk], capacity: int, padding: bytes
) -> dict[str, Any]:
    *offsets, length = accumulate((chunk.length for chunk in chunks), initial=0)
    ids = b"".join(chunk.ids for chunk in chunks)
    return {
        "sequence_id": sequence_id,
        "length": length,
        "ids": ids if length.bit_count() == 1 else ids + padding * (capacity - length),
        "pieces": [
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset)
            for chunk, offset in zip(chunks, offsets, strict=True)
        ],
    }
