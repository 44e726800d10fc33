"""Detect benchmark questions and answers in training texts using a single Aho-Corasick automaton.

Both sides use the same normalisation: A to Z are lowercased, and every non-alphanumeric ASCII character is a word
separator. The automaton holds every window of every item, so a text is scanned once regardless of the item count.
"""

import string
from collections.abc import Sequence
from itertools import pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.batches import (
    TokenizedBatch,
    to_byte_buffers,
    tokenize_batch,
    build_translation_table,
    map_texts,
)
from depotwatch.llm.columns import (
    extract_matches,
    ascii_lower,
    let,
    sanitize_text,
    unique_column_name,
    window_at,
    window_starts,
)
from depotwatch.llm.spans import covered_length, merge_spans
from depotwatch.operators.readings import union_all
from depotwatch.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_NORMALIZATION_TABLE = build_translation_table(_SEPARATORS, lower=True)
_AUTOMATON_BYTES = 4 << 20

_POSITION_FIELDS = ("first_word", "end_word", "start", "end")
_HITS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.string(), **dict.fromkeys(_POSITION_FIELDS, pa.int32())})
)
_SCAN_SCHEMA = f"struct<n_words: bigint, hits: array<struct<item_id: string, {', '.join(f'{p}: int' for p in _POSITION_FIELDS)}>>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_texts: Sequence[str] = ("text",),
    key: str = "doc_id",
    text: str = "text",
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items``.

    ``items`` must have an ``item_id`` column and the ``item_texts`` columns. A window is an n-gram of ``window_words``
    words from an item's text, or the whole text if it is shorter. A document word is a hit if it falls within a window
    match. Adds ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings), ``leaks`` (the matched spans, as code point
    offsets in the original text) and ``contaminated``.

    Each text is scanned in full and independently, without a shuffle, so duplicate rows get the same result and empty
    input yields empty output. A null text has no words, on either side. Duplicate items count once, an item with a
    null id matches but is not listed, and an empty benchmark matches nothing. Input columns are preserved unless an
    added column has the same name.

    Each task receives at most ``automaton_bytes`` of windows, which use about 50 times that much memory. A larger
    benchmark is partitioned, with the same result: the corpus is scanned once per partition, and the hits are joined
    back on ``key`` and text.
    """
    scanned, scan_col = _scan(
        docs,
        _partition_windows(_windows(items, window_words, item_texts), automaton_bytes),
        key,
        text,
    )
    hits = F.col(scan_col)["hits"]
    result_columns = {
        "n_words": F.col(scan_col)["n_words"],
        "n_hit": covered_length(merge_spans(hits["first_word"], hits["end_word"])),
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(hits["item_id"]))),
        "leaks": merge_spans(hits["start"], hits["end"]),
        "contaminated": F.size(hits) > 0,
    }
    return scanned.withColumns(result_columns).drop(scan_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_texts: Sequence[str] = ("text",),
    key: str = "doc_id",
    text: str = "text",
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, with their columns unchanged."""
    scanned, scan_col = _scan(
        docs,
        _partition_windows(_windows(items, window_words, item_texts), automaton_bytes),
        key,
        text,
    )
    return scanned.filter(F.size(F.col(scan_col)["hits"]) == 0).drop(scan_col)


def _scan(
    docs: DataFrame, partitions: Sequence[DataFrame], key: str, text: str
) -> tuple[DataFrame, str]:
    """Add a result column of type ``_SCAN_SCHEMA`` to ``docs``, and return the DataFrame and the column name."""
    scan_col, join_key_col, extra_hits_col = (
        unique_column_name(docs, base_name)
        for base_name in ("scan", "owner", "more_hits")
    )

    def match_windows(df: DataFrame, partition: DataFrame) -> DataFrame:
        return map_texts(
            df, text, _Scanner(partition.toArrow()), scan_col, _SCAN_SCHEMA
        )

    if len(partitions) == 1:
        return match_windows(docs, partitions[0]), scan_col
    keyed_docs = docs.withColumn(join_key_col, F.struct(key, F.xxhash64(text)))
    hits = F.col(scan_col)["hits"]
    hit_dfs = (
        materialize(
            match_windows(keyed_docs, partition)
            .select(join_key_col, F.explode(hits).alias(extra_hits_col))
            .distinct()
        )
        for partition in partitions[1:]
    )
    joined = keyed_docs.join(
        union_all(hit_dfs)
        .groupBy(join_key_col)
        .agg(F.collect_list(extra_hits_col).alias(extra_hits_col)),
        join_key_col,
        "left",
    )
    merged_scan = F.col(scan_col).withField(
        "hits", F.concat(hits, F.coalesce(extra_hits_col, F.array()))
    )
    return (
        match_windows(joined, partitions[0])
        .withColumn(scan_col, merged_scan)
        .drop(join_key_col, extra_hits_col),
        scan_col,
    )


def _windows(
    items: DataFrame, window_words: int, item_texts: Sequence[str]
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")

    def build_windows(words: Column) -> Column:
        starts = window_starts(words, window_words)
        return F.transform(
            starts,
            lambda start: F.concat_ws(" ", *window_at(words, start, window_words)),
        )

    texts = items.select(
        F.col("item_id").cast("string"), F.explode(F.array(*item_texts)).alias("text")
    )
    words = extract_matches(ascii_lower(sanitize_text("text")), _WORD_PATTERN)
    return (
        texts.select("item_id", F.explode(let(words, build_windows)).alias("words"))
        .filter(F.col("words") != "")
        .distinct()
    )


def _partition_windows(windows: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the windows until each partition measures at most ``max_bytes`` or holds a single window."""
    if max_bytes < 1:
        raise ValueError("automaton_bytes must be at least 1")
    n_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_partitions))
        sizes = windows.groupBy(partition_id).agg(
            F.sum(F.octet_length("words")).alias("bytes"), F.count("*").alias("windows")
        )
        (largest_size,) = (
            sizes.filter(F.col("windows") > 1)
            .agg(F.coalesce(F.max("bytes"), F.lit(0)))
            .first()
        )
        if largest_size <= max_bytes:
            return [
                windows.filter(partition_id == index) for index in range(n_partitions)
            ]
        n_partitions = ceil(n_partitions * largest_size / max_bytes)


class _Scanner:
    """Scan UTF-8 text with each byte treated as one character. Windows are space-padded to match whole words only."""

    def __init__(self, windows: pa.Table):
        self._windows, self._automaton = windows, None

    def _build(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window in (
            self._windows.group_by("words").aggregate([("item_id", "list")]).to_pylist()
        ):
            pattern = f" {window['words']} ".encode().decode("latin-1")
            automaton.add_word(
                pattern, (pattern.count(" ") - 1, window["item_id_list"])
            )
        automaton.make_automaton()
        return automaton

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._automaton is None:
            self._automaton = self._build()
        tokenized = tokenize_batch(texts, _NORMALIZATION_TABLE)
        normalised = " " + tokenized.spaced.decode("latin-1")
        hits = []
        for row_index, (start, end) in enumerate(
            pairwise(tokenized.bounds[tokenized.firsts].tolist())
        ):
            matches = (
                list(self._automaton.iter(normalised[start : end + 1]))
                if len(self._windows)
                else []
            )
            hits.append(
                _locate_matches(matches, tokenized, row_index, texts) if matches else []
            )
        return pa.StructArray.from_arrays(
            [np.diff(tokenized.firsts), pa.array(hits, _HITS_ARROW_TYPE)],
            ["n_words", "hits"],
        )


def _locate_matches(
    matches: list, tokenized: TokenizedBatch, row_index: int, texts: pa.Array
) -> list[tuple]:
    """Merge one text's matches into word spans per item, and map each span to code point offsets in the text."""
    first, last = tokenized.firsts[row_index : row_index + 2]
    bounds = tokenized.bounds[first : last + 1]
    source_offsets = tokenized.origins[first:last]
    end_words = np.searchsorted(
        bounds - bounds[0], [end for end, _ in matches]
    ).tolist()
    spans_by_item: dict[str | None, list[list[int]]] = {}
    for end_word, (_, (width, item_ids)) in zip(end_words, matches, strict=True):
        for item_id in item_ids:
            spans = spans_by_item.setdefault(item_id, [])
            if spans and spans[-1][1] >= end_word - width:
                spans[-1] = [min(spans[-1][0], end_word - width), end_word]
            else:
                spans.append([end_word - width, end_word])

    data, _ = to_byte_buffers(texts[row_index : row_index + 1])
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (source_offsets, source_offsets + np.diff(bounds) - 1)
    )
    return [
        (
            item_id,
            first_word,
            end_word,
            int(starts[first_word]),
            int(ends[end_word - 1]),
        )
        for item_id, spans in spans_by_item.items()
        for first_word, end_word in spans
    ]
