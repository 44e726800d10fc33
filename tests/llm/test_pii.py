"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from depotwatch.llm.label_model import fit_label_model
from depotwatch.llm.pii import find_pii, fit_span_classifier, redact_pii
from depotwatch.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    make_unique_text,
    sample_texts,
    write_corpus,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..+- ()_\n😀a0",
    "b.c",
    "x@y.z",
    "1.25.",
    "3.4",
    "256",
    "007.",
    "1111 ",
    "+49 ",
    "4111111111111111",
]


def reference_rule_based_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_labelled_sentences(seed, n_sentences):
    """Generate ``(text, expected PII values)`` pairs, each with one candidate span that may or may not be PII."""
    rng, examples = random.Random(seed), []

    def fill_digits(template):
        return "".join(
            rng.choice("2345678") if char == "#" else char for char in template
        )

    for _ in range(n_sentences):
        known_name = f"{rng.choice(['Mary', 'Klaus', 'Sophie', 'Juan'])} {rng.choice(['Miller', 'Weber', 'Dupont'])}"
        unknown_name = " ".join(
            word.strip(",").capitalize()
            for word in make_unique_text(rng.random(), 3).split()[1:]
        )
        prefix, value, is_pii = rng.choice(
            [
                ("we met", known_name, True),
                ("thanks to Dr.", unknown_name, True),
                ("please call", fill_digits("(###) ###-####"), True),
                ("reach us on", fill_digits("###-###-####"), True),
                ("her ssn is", fill_digits("1##-##-####"), True),
                ("she was born on", fill_digits("1#.0#.19##"), True),
                ("my account", fill_digits("##########"), True),
                ("he lives at", fill_digits("## Maple Street"), True),
                ("pay to", "GB82 WEST 1234 5698 7654 32", True),
                ("we saw", unknown_name, False),
                ("under the", "General Public License", False),
                ("contact the", "Open Science Foundation", False),
                ("order number", fill_digits("###-###-####"), False),
                ("see part", fill_digits("1##-##-####"), False),
                ("released on", fill_digits("20##-0#-1#"), False),
                ("it weighs", fill_digits("#########"), False),
                ("type", "000-00-0000", False),
                ("a code like", "GB00 WEST 1234 5698 7654 32", False),
            ]
        )
        examples.append(
            (
                f"{make_unique_text(rng.random(), 8)} {prefix} {value} and so on.",
                [value] if is_pii else [],
            )
        )
    return examples


def test_rule_based_spans_match_regex_reference(spark, tmp_path, small_dir):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts(small_dir),
        *("".join(rng.choices(FRAGMENTS, k=200)) for _ in range(200)),
    ]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@" + "b." * 50_000 + "c",
        "é 10.0.0.1 " * 3000,
        "+1" + "(" * 50_000,
    ]
    texts += [
        "Ab " * 10_000 + "1",
        "A" + "b" * 100_000 + " 1",
        "Dr. " * 10_000,
        "2001:" * 20_000,
    ]
    result = collect_sorted(personal_data_spans(spark, write_corpus(tmp_path, texts)))
    for row, text in zip(result, texts, strict=True):
        spans = reference_rule_based_spans(text)
        assert row["spans"].split(",")[: len(spans)] == spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_PATTERNS] == [
            sum(s.startswith(kind) for s in spans) for kind in PII_PATTERNS
        ]
    assert all(
        sum(row[f"n_{kind}"] > 0 for row in result) > 20 for kind in PII_PATTERNS
    )


def test_classifier_is_accurate_on_held_out_sentences(spark):
    model = fit_span_classifier(
        make_docs_df(spark, [text for text, _ in make_labelled_sentences(1, 1500)])
    )
    texts, expected = zip(*make_labelled_sentences(2, 400), strict=True)
    rows = collect_sorted(find_pii(make_docs_df(spark, texts), model))
    predictions = [
        [row["text"][span["start"] : span["end"]] for span in row["personal_data"]]
        for row in rows
    ]
    assert (
        np.mean(
            [
                prediction == label
                for prediction, label in zip(predictions, expected, strict=True)
            ]
        )
        >= 0.98
    )


def test_redacts_names_addresses_dates_and_numbers_in_four_languages(spark):
    annotated = [
        "Dr. [Miller] will see you. Prof. Dr. [Xaver Peter Quendel] will not.",
        "Yesterday [John Smith] met [Jean-Pierre Martin] and [Mary F. Jones].",
        "Ask Mrs. [O'Brien] or Mr. [Angus McDonald].",
        "Sie wohnt in der [Hauptstraße 12a], er in der [Berliner Str. 5].",
        "Vive en la [Calle de Alcalá, 14] desde mayo.",
        "She was born on [March 12th, 1985] and he was born on [3 May 1979].",
        "Geboren am [1. März 1990]. Née le [1er août 2001]. Nacida el [4 de julio de 1988].",
        "Telefon: [030 12345678], téléphone : [01 23 45 67 89], phone: [020 7946 0018].",
        "A login from [2001:db8:85a3::8a2e:370:7334] at 2025:03:03:07:00.",
        "The Daily Times opened on March 12, 1985 at 01.02.2020 12:30. Later, Chapter 5 followed.",
    ]
    redacted = collect_sorted(
        redact_pii(
            make_docs_df(spark, [re.sub("[][]", "", text) for text in annotated]), "█"
        )
    )
    assert [row["text"] for row in redacted] == [
        re.sub(r"\[.*?]", "█", text) for text in annotated
    ]


def test_classifier_adds_no_spans_on_sample_corpus(spark, medium_dir):
    spans = ",".join(
        row.spans for row in personal_data_spans(spark, medium_dir).collect()
    )
    assert set(re.findall("[a-z]+", spans)) <= set(PII_PATTERNS)


def test_label_model_learns_reliabilities_and_feature_weights_without_labels(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.55])
    feature = rng.integers(2, size=20_000)
    labels = rng.random(len(feature)) < np.where(feature, 0.7, 0.1)
    is_correct_vote = rng.random((len(labels), 4)) < reliabilities
    has_vote = rng.random((len(labels), 4)) < 0.8
    votes = np.where(is_correct_vote == labels[:, None], 1, -1) * has_vote
    rows = list(
        zip(votes.tolist(), feature[:, None].tolist(), labels.tolist(), strict=True)
    )
    examples_df = spark.createDataFrame(
        rows, "votes ARRAY<INT>, features ARRAY<INT>, truth BOOLEAN"
    )

    model = fit_label_model(
        examples_df, dict.fromkeys("abcd", (0.5, 0.99)), n_features=2
    )
    np.testing.assert_allclose(
        list(model.reliabilities.values()), reliabilities, atol=0.03
    )
    assert model.feature_weights[0] < 0 < model.feature_weights[1]
    is_correct_prediction = (
        model.probability(F.col("votes"), F.col("features")) > 0.5
    ) == F.col("truth")
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == labels)
    assert (
        examples_df.agg(F.avg(is_correct_prediction.cast("int"))).first()[0]
        > majority_vote_accuracy + 0.03
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        "é😀 Dear Mary Miller, write to 10.0.0.1@example.org or +1 (202) 555-0100.",
        "plain",
        None,
    ]
    redacted = [
        row["text"]
        for row in collect_sorted(redact_pii(make_docs_df(spark, texts), "█"))
    ]
    assert redacted == ["é😀 Dear █, write to █ or █.", "plain", None]
