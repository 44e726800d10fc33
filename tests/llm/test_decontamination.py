import re
from collections import Counter

import pytest

from depotwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_repetitive_texts,
    make_docs_df,
    collect_sorted,
    items,
    make_unique_text,
)


def normalize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(text, benchmark, ngram_size):
    words = normalize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in benchmark:
        item_words = normalize_words(item)
        size = min(ngram_size, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if size and words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "options", [{}, {"automaton_bytes": 1200}], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force_ngram_search(spark, options):
    question = make_unique_text(50, 25)
    benchmark = [
        *enumerate(make_repetitive_texts(11, 12)),
        (100, question),
        (100, question),
        (20, question[40:]),
        (9, "Two, WORDS!"),
    ]
    benchmark += [(30, None), (31, "?!"), (None, "nul")]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_repetitive_texts(10, 80),
        question,
        f"{make_unique_text(0, 5000)} {question.replace(' ', ' - ')}",
        question[:45],
    ]
    result_df = find_contamination(
        make_docs_df(spark, texts), spark.createDataFrame(items(benchmark)), **options
    )
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in collect_sorted(result_df)
    ]
    assert actual == [reference_overlap(text, benchmark, 10) for text in texts]


def test_leak_spans_index_into_original_text(spark):
    item = "q1", "Who wrote the café menu?", "A. Cook"
    benchmark_df = spark.createDataFrame([item], ["item_id", "question", "answer"])
    texts = [
        "😀 größer: WHO  wrote,\nthe café... é; a cook",
        "somewho wrote these; a cooking pot",
    ]
    docs_df = make_docs_df(spark, texts)
    options = {"window_words": 3, "item_texts": ["question", "answer"]}
    rows = collect_sorted(find_contamination(docs_df, benchmark_df, **options))
    leaks = [
        [row["text"][span["start"] : span["end"]] for span in row["leaks"]]
        for row in rows
    ]
    assert leaks == [["WHO  wrote,\nthe café", "a cook"], []]
    assert [
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, **options).collect()
    ] == [1]


def test_empty_benchmark_produces_no_matches(spark):
    (row,) = collect_sorted(
        find_contamination(
            make_docs_df(spark, ["some words"]), spark.createDataFrame(items([]))
        )
    )
    assert (
        row["n_words"],
        row["n_hit"],
        row["item_ids"],
        row["leaks"],
        row["contaminated"],
    ) == (2, 0, [], [], False)


def test_multiple_automata_do_not_merge_rows_with_null_or_duplicate_keys(spark):
    benchmark_df = spark.createDataFrame(
        items(enumerate(["alpha", "beta", "gamma", "delta"]))
    )
    rows = [
        (1, "alpha beta"),
        (1, "alpha beta"),
        (1, "clean"),
        (None, "gamma delta"),
        (None, "clean"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        make_docs_df(spark, rows), benchmark_df, automaton_bytes=10
    )
    assert clean_df.columns == DOCUMENT_SCHEMA.names
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        [rows[2], *rows[4:]]
    )
