import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from depotwatch.llm.queries import secret_spans
from depotwatch.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    sample_texts,
    write_corpus,
)

# All keys, passwords and digests in this file are synthetic test data.
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "toKen",
        "to\u212aen",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "abc",
        "hunter2",
        "0123456789abcdef",
        "QQQQ2222WWWW3333",
    ),
]
SECRET_PATTERNS = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(
            pattern, text or "", re.ASCII | (re.IGNORECASE if kind == "assign" else 0)
        )
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_random_strings(spark, texts):
    rows = collect_sorted(find_secrets(make_docs_df(spark, texts)))
    return [
        [
            row["text"][s["start"] : s["end"]]
            for s in row["secrets"]
            if s["kind"] == "random"
        ]
        for row in rows
    ]


def test_known_patterns_match_reference_regex_search(spark, tmp_path, small_dir):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts(small_dir),
        *("".join(rng.choices(FRAGMENTS, k=150)) for _ in range(200)),
    ]
    texts += [
        "token: token : abcdefg",
        "f" * 200_000,
        "secret=abcdef " * 5000,
        "a-" * 100_000 + "aA",
    ]
    texts += ["aB!c1%" * 50_000, "abc" + "De1" * 100_000 + "X"]
    result = collect_sorted(secret_spans(spark, write_corpus(tmp_path, texts)))
    for row, text in zip(result, texts, strict=True):
        spans = reference_pattern_spans(text)
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == expected
    assert all(sum(row[f"n_{kind}"] for row in result) > 20 for kind in SECRET_PATTERNS)


def test_detects_random_keys_in_unknown_formats(spark):
    rng = random.Random(8)
    keys = [
        *(
            "".join(
                rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 50))
            )
            for _ in range(200)
        ),
        *(
            "zz_live_"
            + "".join(rng.choices(string.ascii_letters + string.digits, k=32))
            for _ in range(100)
        ),
        *(
            "".join(rng.choices(string.ascii_lowercase + string.digits, k=30))
            for _ in range(100)
        ),
        *(base64.b64encode(rng.randbytes(32)).decode() for _ in range(100)),
    ]
    detected = detect_random_strings(
        spark, [f"Größe 😀 {key}, then more." for key in keys]
    )
    assert sum(
        matches == [key] for matches, key in zip(detected, keys, strict=True)
    ) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_lowercase, 32),
        (string.ascii_uppercase, 32),
        (f"{string.ascii_letters}0123456789!@#$%^&*", 20),
    ],
    ids=["lower case", "upper case", "with symbols"],
)
def test_detects_full_span_of_single_case_keys_and_passwords_with_symbols(
    spark, alphabet, length
):
    rng = random.Random(10)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(400)]
    detected = detect_random_strings(
        spark, [f'Log in 😀 with "{key}".' for key in keys]
    )
    assert sum(
        matches == [key] for matches, key in zip(detected, keys, strict=True)
    ) >= 0.95 * len(keys)


def test_detects_keys_embedded_in_urls_and_identifiers(spark):
    rng = random.Random(9)
    templates = [
        "https://hooks.example.com/services/notifications/incoming/{}",
        "é production_payment_service_credential_{}_rotated_yesterday",
        f"https://example.org/{{}}/{uuid.UUID(int=rng.getrandbits(128))}",
    ]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(300)
    ]
    detected = detect_random_strings(
        spark, [templates[i % 3].format(key) for i, key in enumerate(keys)]
    )
    assert sum(
        len(matches) == 1 and key in matches[0]
        for matches, key in zip(detected, keys, strict=True)
    ) >= 0.98 * len(keys)


def test_digests_identifiers_and_prose_are_not_flagged_as_random(spark, small_dir):
    non_secrets = [
        hashlib.sha1(b"x").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        f"https://example.org/items/{uuid.UUID(int=random.Random(0).getrandbits(128))}",
        f"https://example.org/{uuid.UUID(int=random.Random(1).getrandbits(128))}/edit",
        f"img_{uuid.UUID(int=random.Random(2).getrandbits(128))}_v2",
        f"https://example.org/a/commit/{hashlib.sha1(b'y').hexdigest().upper()}/files",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV order_01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2025-03-03T070005Z 9807915762804490",
        "AbstractSingletonProxyFactoryBean getElementsByTagNameNS2",
        "MAX_RETRY_COUNT_PER_HOST /usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrtsgesellschaft",
        "Rindfleischetikettierungsgesetz lentokonesuihkuturbiinimoottori antidisestablishmentarianism",
        f"utf8ToUtf16LeBuf {string.ascii_lowercase} {string.ascii_letters}0123456789+/ GATTACAGGCTTAACGGTACCATGCGTA",
        "Jane.Doe1984@Example-Mail.org https://example.org/wiki/K%C3%B6ln_%28Stadt%29#Lage_und_Klima",
        "**Important**Notice!!! AT&T-Mobility-R&D $$$BUY-NOW!!!$$$#1 #*$%&#*$%&#*$%&#*$%&",
    ]
    assert not any(
        detect_random_strings(spark, [*non_secrets, *sample_texts(small_dir)])
    )


def test_redacted_text_has_no_detectable_secrets(spark):
    texts = [
        f'é😀 token = "{"ab12" * 10}" and Zk8pQ2vXw9LmT4sYb7Nc end',
        "AKIA" + "Q2" * 8,
        "plain",
        "",
        None,
    ]
    redacted_df = redact_secrets(make_docs_df(spark, texts))
    expected = ['é😀 [REDACTED]" and [REDACTED] end', "[REDACTED]", "plain", "", None]
    assert [
        (row["text"], row["secrets"])
        for row in collect_sorted(find_secrets(redacted_df))
    ] == [(t, []) for t in expected]


def test_redacts_long_text_with_many_secrets(spark):
    gaps = ["😀é\n" * (i % 700 if i < 1400 else 1) for i in range(60_000)]
    (row,) = redact_secrets(make_docs_df(spark, ["secret=abcdef".join(gaps)])).collect()
    assert row.text == "[REDACTED]".join(gaps).replace("[REDACTED]" * 2, "[REDACTED]")
