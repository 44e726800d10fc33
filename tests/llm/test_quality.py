from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotwatch.llm.quality import Threshold, drop_low_quality, evaluate_quality
from depotwatch.llm.queries import quality_rules, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_repetitive_texts,
    make_docs_df,
    collect_sorted,
    make_unique_text,
    sample_texts,
    words,
    write_corpus,
)


def reference_counts(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def test_counts_match_reference_implementation(spark, tmp_path, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_repetitive_texts(1, 150),
        *sample_texts(small_dir),
        "so " * 20_000,
    ]
    for row, text in zip(
        collect_sorted(quality_rules(spark, write_corpus(tmp_path, texts))),
        texts,
        strict=True,
    ):
        expected = reference_counts(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_flags_only_its_own_violation(spark):
    clean_words = words(make_unique_text(1, 80))
    lines = [" ".join(clean_words[i : i + 4]) for i in range(0, 80, 4)]
    cases = {
        None: " ".join(clean_words),
        "words": " ".join(clean_words[:9]),
        "word_length": " ".join(word * 4 for word in clean_words[:20]),
        "symbols_per_word": "### ".join(clean_words[:20]),
        "exclamations_per_word": "!! ".join(clean_words[:20]),
        "stop_word_share": " ".join(word for word in clean_words if len(word) > 4),
        "repeated_word_share": " ".join(clean_words + clean_words[:12]),
        "duplicate_line_share": " ".join(clean_words) + "\nMenu" * 4,
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... " for line in lines),
    }
    rows = collect_sorted(evaluate_quality(make_docs_df(spark, list(cases.values()))))
    assert [row["failed_rules"] for row in rows] == [
        [rule] if rule else [] for rule in cases
    ]
    assert [row["kept"] for row in rows] == [rule is None for rule in cases]


def test_value_equal_to_threshold_passes(spark):
    repeated = "a b c d e "
    texts = [
        repeated + make_unique_text(2, 40) + " " + repeated,
        repeated + make_unique_text(2, 39) + " " + repeated,
        make_unique_text(3, 10),
    ]
    assert [
        row["kept"]
        for row in collect_sorted(evaluate_quality(make_docs_df(spark, texts)))
    ] == [True, False, True]


def test_thresholds_and_stop_words_are_configurable(spark):
    docs_df = make_docs_df(spark, ["yang dan itu", "the of and", None])
    rule = Threshold("stop_word_share", least=0.5)
    assert [
        row["doc_id"]
        for row in collect_sorted(drop_low_quality(docs_df, [rule], {"yang", "dan"}))
    ] == [0, 2]
    assert drop_low_quality(docs_df, []).count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("beauty")


def test_quality_filter_agrees_with_sample_labels(spark, medium_dir):
    labeled_df = quality_rules(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_large_document_is_counted_without_truncation(spark):
    """Guard against steps that are quadratic in text length, which would take hours on this input."""
    text = " ".join(map(str, [*range(500_000), *range(7)]))
    (row,) = collect_sorted(evaluate_quality(make_docs_df(spark, [text])).drop("text"))
    assert (row["n_words"], row["n_repeat_words"]) == (500_007, 14)
