"""Remove passages that already appear in an earlier document, using Rabin-Karp hashes of sliding word windows.

A corpus has about as many windows as words, too many to shuffle as individual rows. Windows are packed into binary
blocks, one per bucket, and each task processes one bucket at a time. Each window has two independent hashes: one
selects its bucket, and 64 bits of the other are compared within that bucket. Bucket size stays constant as the corpus
grows, so the false positive rate per window stays near one in 10**13.

Duplicates are also marked map-side before each shuffle, so a passage shared by many documents does not skew a bucket.
After detection, duplicates are shuffled the same way to their document's bucket and merged into spans. If there are so
many buckets that blocks would hold only a few windows, each shuffle is split into several hops, each of which sets one
digit of the bucket ID.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.batches import (
    WHITESPACE,
    to_binary_array,
    tokenize_batch,
    build_translation_table,
    concat_ranges,
    run_starts,
    iter_runs,
    iter_batch_slices,
)
from depotwatch.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    extract_matches,
    let,
    sanitize_text,
    unique_column_name,
)
from depotwatch.llm.spans import covered_length, gaps_between
from depotwatch.scratch import materialize
from depotwatch.session import default_settings

_CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE, lower=False)
# Odd bases for the two polynomial hashes, computed modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MAX_KEY = 2**63 - 1
# ``route`` holds the digits of the target bucket ID for the remaining hops.
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("doc", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("route", "<u4"),
        ("is_repeat", "?"),
    ]
)
_BLOCKS_SCHEMA = "bucket INT, windows BINARY"
_SPANS_SCHEMA = "doc BIGINT, version INT, spans ARRAY<STRUCT<start: INT, end: INT>>"
# Clean up the windows' shuffle files before joining the texts, and cap Arrow batches to limit per-task memory overhead.
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

_Batches = Iterable[pa.RecordBatch]
# (bucket ID, windows) pairs.
_Buckets = Iterator[tuple[int, np.ndarray]]
_Reader = Callable[[_Batches], _Buckets]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 4 << 20,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Remove from each text every word window that also occurs in a document with a smaller integer key.

    Words are split on ASCII whitespace and compared without normalization. Each word is removed with its trailing
    whitespace; the rest of the text is preserved. Windows are matched against the original texts, before any removal.
    Adds ``removed`` (the merged spans of removed word indices) and ``n_removed``.

    Null texts and texts shorter than a window are unchanged. Rows with the same key are not deduplicated against each
    other, and null keys sort last. Empty input gives empty output. Other columns pass through, but the added columns
    overwrite any with the same name.

    Each task holds the windows for about ``bucket_bytes`` of text, using roughly 30 times that much memory, and splits
    them into at most ``max_fan_out`` blocks. Neither setting affects the result.
    """
    if window_words < 1 or bucket_bytes < 1 or max_fan_out < 2:
        raise ValueError(
            "window_words and bucket_bytes must be at least 1, and max_fan_out at least 2"
        )
    doc_id = F.coalesce(F.col(key).cast("bigint"), F.lit(_MAX_KEY))
    key_stats = docs.groupBy(doc_id).agg(
        F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")
    )
    has_duplicate_keys, n_bytes = key_stats.agg(
        F.max("rows") > 1, F.sum("bytes")
    ).first()
    # A text hash distinguishes rows that share a key. If keys are unique, use a constant 0, which compresses away.
    doc_key = F.struct(
        doc_id.alias("doc"),
        (F.hash(text) if has_duplicate_keys else F.lit(0)).alias("version"),
    )
    texts = docs.select(
        doc_key.alias("owner"), sanitize_text(text).alias("text")
    ).select("owner.*", "text")
    router = _Router.for_buckets(docs, ceil((n_bytes or 0) / bucket_bytes), max_fan_out)
    with default_settings(docs.sparkSession, _SPARK_CONF):
        spans = _find_repeated_spans(
            texts.distinct() if has_duplicate_keys else texts,
            window_words,
            bucket_bytes,
            router,
        )
        spans = materialize(spans.hint("rebalance"))

    doc_key_col = unique_column_name(docs, "owner")
    spans_col = unique_column_name(docs, "spans")
    spans = spans.select(
        F.struct("doc", "version").alias(doc_key_col), F.col("spans").alias(spans_col)
    )
    matched_spans = F.col(spans_col)
    removed = F.coalesce(matched_spans, F.array())
    output_columns = {
        text: F.when(matched_spans.isNull(), F.col(text)).otherwise(
            _remove_word_spans(F.col(text), matched_spans)
        ),
        "removed": removed,
        "n_removed": covered_length(removed),
    }
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    joined = docs.withColumn(doc_key_col, doc_key).join(
        spans.hint("shuffle_hash"), doc_key_col, "left"
    )
    return joined.withColumns(output_columns).drop(doc_key_col, spans_col)


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def filter_words(words: Column) -> Column:
        gaps = F.filter(
            gaps_between(spans, F.size(words)), lambda gap: gap["start"] < gap["end"]
        )
        indices = F.flatten(
            F.transform(gaps, lambda gap: F.sequence(gap["start"], gap["end"] - 1))
        )
        return F.transform(indices, lambda i: words[i])

    return F.concat_ws(
        "",
        F.regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0),
        let(
            extract_matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), filter_words
        ),
    )


@dataclass(frozen=True)
class _Router:
    """Shuffles windows to the bucket given by their ``route`` field, in one or more hops."""

    partitions: int
    fan_out: int
    hops: int

    @classmethod
    def for_buckets(cls, df: DataFrame, n_buckets: int, max_fan_out: int) -> "_Router":
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = partitions * max(ceil(n_buckets / partitions), 1)
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_buckets)
        return cls(partitions, ceil(n_buckets ** (1 / hops)), hops)

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.hops

    def send(self, df: DataFrame, read_input: _Reader, on: _Reader) -> DataFrame:
        """Shuffle windows to their target buckets and return them as serialized blocks.

        ``read_input`` reads the windows from ``df`` for the first hop; ``on`` reads them for each subsequent hop.
        """
        for hop in range(self.hops):
            blocks = df.mapInArrow(
                partial(self._hop, self.fan_out**hop, on if hop else read_input),
                _BLOCKS_SCHEMA,
            )
            df = blocks.repartitionById(self.partitions, "bucket").sortWithinPartitions(
                "bucket"
            )
        return df

    def _hop(self, stride: int, read: _Reader, batches: _Batches) -> _Batches:
        for bucket, windows in read(batches):
            windows["route"], digits = np.divmod(windows["route"], self.fan_out)
            order = np.argsort(
                digits.astype(np.min_scalar_type(self.fan_out)), kind="stable"
            )
            targets = (
                bucket
                + (digits[order].astype(np.int32) - bucket // stride % self.fan_out)
                * stride
            )
            blocks = pa.array(
                [
                    _serialize_windows(windows.take(order[run]))
                    for run in iter_runs(targets)
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"bucket": targets[run_starts(targets)], "windows": blocks}
            )


def _find_repeated_spans(
    texts: DataFrame, window_words: int, bucket_bytes: int, router: _Router
) -> DataFrame:
    """Return one row per document that shares windows with an earlier one, with those windows merged into ``spans``."""
    n_buckets = router.n_buckets

    def hash_batches(batches: _Batches) -> _Buckets:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"], bucket_bytes)
        ):
            initial_bucket = (
                xxhash.xxh64_intdigest(docs["doc"].to_numpy().tobytes()) % n_buckets
            )
            yield initial_bucket, _mark_duplicate_windows(
                _hash_windows(docs, window_words, n_buckets), n_buckets
            )

    def mark_duplicates(batches: _Batches) -> _Buckets:
        return (
            (bucket, _mark_duplicate_windows(windows, n_buckets))
            for bucket, windows in _deserialize_windows(batches)
        )

    def select_duplicates(batches: _Batches) -> _Buckets:
        return (
            (bucket, windows[windows["is_repeat"]])
            for bucket, windows in mark_duplicates(batches)
        )

    def merge_into_spans(batches: _Batches) -> _Batches:
        return (
            _merge_windows(windows, window_words)
            for _, windows in _deserialize_windows(batches)
        )

    # Map-side duplicate marking depends on row order, so sort the input to keep task retries deterministic.
    by_hash = router.send(
        texts.sortWithinPartitions("doc", "version"), hash_batches, on=mark_duplicates
    )
    return router.send(by_hash, select_duplicates, on=_deserialize_windows).mapInArrow(
        merge_into_spans, _SPANS_SCHEMA
    )


def _hash_windows(
    docs: pa.RecordBatch, window_words: int, n_buckets: int
) -> np.ndarray:
    words = tokenize_batch(docs["text"], _CASE_SENSITIVE_TABLE)
    dict_encoded = to_binary_array(words.spaced, words.bounds).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, dict_encoded.dictionary.to_pylist()))
    word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    n_windows = np.maximum(np.diff(words.firsts) - window_words + 1, 0)
    start_indices = concat_ranges(words.firsts[:-1], n_windows)
    match_hashes, routing_hashes = (
        _rolling_hashes(values[dict_encoded.indices.to_numpy()], base, window_words)[
            start_indices
        ]
        for values, base in zip(word_hashes, _HASH_BASES, strict=True)
    )
    windows = np.zeros(len(start_indices), _WINDOW_DTYPE)
    windows["hash"], windows["route"] = match_hashes, (routing_hashes >> 16) % n_buckets
    windows["start"] = start_indices - np.repeat(words.firsts[:-1], n_windows)
    for name in ("doc", "version"):
        windows[name] = np.repeat(docs[name].to_numpy(), n_windows)
    return windows


def _rolling_hashes(values: np.ndarray, base: int, width: int) -> np.ndarray:
    """Compute the polynomial hash in ``base`` of every ``width`` consecutive values, using prefix sums."""

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * powers(base))]
    )
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * powers(pow(base, -1, 2**64))[: len(window_sums)]


def _mark_duplicate_windows(windows: np.ndarray, n_buckets: int) -> np.ndarray:
    """Mark windows whose hash also occurs in a document with a smaller key, and reroute them by document.

    Their hashes are no longer needed and are zeroed so that they compress away.
    """
    order = np.argsort(windows["hash"])
    doc_ids = windows["doc"][order]
    group_starts = run_starts(windows["hash"][order])
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )
    windows["is_repeat"][order[doc_ids > min_doc_ids]] = True
    duplicate_indices = np.flatnonzero(windows["is_repeat"])
    windows["hash"][duplicate_indices] = 0
    doc_keys = (
        windows["doc"][duplicate_indices] ^ windows["version"][duplicate_indices]
    ).view(np.uint64)
    windows["route"][duplicate_indices] = (
        doc_keys * np.uint64(_HASH_BASES[0]) >> 32
    ) % n_buckets
    return windows


def _merge_windows(duplicates: np.ndarray, window_words: int) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent windows into spans."""
    order = np.lexsort((duplicates["start"], duplicates["version"], duplicates["doc"]))
    doc_ids, versions, starts = (
        duplicates[name][order] for name in ("doc", "version", "start")
    )
    doc_offsets = run_starts(doc_ids, versions)
    span_offsets = np.union1d(
        doc_offsets, np.flatnonzero(np.diff(starts) > window_words) + 1
    )
    ends = np.maximum.reduceat(starts, span_offsets) + window_words
    spans = pa.StructArray.from_arrays([starts[span_offsets], ends], ["start", "end"])
    list_offsets = np.append(
        np.searchsorted(span_offsets, doc_offsets), len(span_offsets)
    ).astype(np.int32)
    spans_by_doc = pa.ListArray.from_arrays(list_offsets, spans)
    return pa.record_batch(
        {
            "doc": doc_ids[doc_offsets],
            "version": versions[doc_offsets],
            "spans": spans_by_doc,
        }
    )


def _serialize_windows(windows: np.ndarray) -> bytes:
    """Serialize windows in byte-transposed order, so that Spark compresses near-constant bytes efficiently."""
    return windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T.tobytes()


def _deserialize_windows(batches: _Batches) -> _Buckets:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["windows"], strict=True)
    )
    for bucket, blocks in groupby(rows, lambda row: row[0]):
        planes = (
            np.frombuffer(block.as_buffer(), np.uint8).reshape(
                _WINDOW_DTYPE.itemsize, -1
            )
            for _, block in blocks
        )
        yield bucket, np.concatenate([plane.T.ravel() for plane in planes]).view(
            _WINDOW_DTYPE
        )
