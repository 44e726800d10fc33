"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

_NUMBER, _TEXT = pa.int64(), pa.string()
DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER)
)
ITEM_SCHEMA = pa.schema(dict(item_id=_NUMBER, text=_TEXT))

_SYLLABLES = "ka lo mi ne ru sa té vo wi zü bra cle dro fen gus".split()
_FUNCTION_WORDS = "the of and to in".split()


def make_unique_text(seed, n_words):
    """Generate text whose longer word n-grams are unique, both within the text and across seeds."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = (
            "".join(rng.choices(_SYLLABLES, k=3))
            if i % 4
            else rng.choice(_FUNCTION_WORDS)
        )
        words.append(word + (".\n" if i % 40 == 39 else ", " if i % 9 == 8 else " "))
    return "".join(words).rstrip()


def make_repetitive_texts(
    seed, n_texts, vocabulary=("a", "B", "b", "é", "É", "😀", "x.y", "#", "the")
):
    """Generate texts with mixed whitespace from a tiny vocabulary, so n-grams repeat within and across texts."""
    rng = random.Random(seed)
    separators = [" "] * 8 + ["  ", "\n", "\t", "\r\n", "\x0b", "\x0c", "\n\n", "\xa0"]
    return [
        "".join(
            rng.choice(separators) + rng.choice(vocabulary[:size])
            for _ in range(rng.randrange(60))
        )
        for size in rng.choices(range(1, len(vocabulary) + 1), k=n_texts)
    ]


EDGE_CASE_TEXTS = [None, "", " \t\n\r ", "one", "Two words", "\x00 nul \x00"]
EDGE_CASE_TEXTS += ["İ ſ K\u2028ß 😀😀", "x" * 70_000, make_unique_text(0, 30_000)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(rows):
    """Build an Arrow table of documents from texts or ``(doc_id, text)`` pairs."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        dict(doc_id=doc_id, text=text, source="web", n_chars=text and len(text) or None)
        for doc_id, text in pairs
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def items(rows):
    return pa.Table.from_pylist(
        [dict(item_id=item_id, text=text) for item_id, text in rows], ITEM_SCHEMA
    )


def make_docs_df(spark, rows):
    return spark.createDataFrame(documents(rows))


def write_corpus(directory, docs, benchmark=()):
    pq.write_table(documents(docs), f"{directory}/documents.parquet")
    pq.write_table(items(benchmark), f"{directory}/benchmark.parquet")
    return str(directory)


def collect_sorted(df, sort_key="doc_id"):
    """Collect the rows of ``df`` as dictionaries, sorted by ``sort_key``."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def sample_texts(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
