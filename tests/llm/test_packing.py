import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotwatch.llm.packing import pack_sequences, compute_chunk_lengths, explode_chunks
from depotwatch.llm.queries import harmonic_packing
from depotwatch.llm.vocabularies import Encoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_repetitive_texts,
    make_docs_df,
    make_unique_text,
    sample_texts,
    write_corpus,
)

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u1680\u2003\u3000aZé9.'😀€¡",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary_path("byte_bpe_50k.json"))


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_of, encoder.encode(pa.array(texts)))) == expected


def test_tokenizer_with_normalizer_encodes_full_texts():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["Hello  big\nWorld", ""]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert list(map(ids_of, Encoder(path).encode(pa.array(texts)))) == expected


@given(
    st.integers(1, 5000), st.sampled_from([(1024, 32), (1024, 1), (100, 7), (16, 16)])
)
def test_chunk_padding_does_not_exceed_smallest_slot_size(n_tokens, packing_config):
    capacity, classes = packing_config
    lengths = list(compute_chunk_lengths(n_tokens, capacity, classes))
    assert sum(lengths) == n_tokens
    assert all(
        0
        <= capacity // min(capacity // length, classes) - length
        <= capacity // classes
        for length in lengths
    )


def test_packs_every_token_exactly_once_with_low_padding(
    spark, tmp_path, small_dir, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *make_repetitive_texts(2, 40), *sample_texts(small_dir)]
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in harmonic_packing(spark, write_corpus(tmp_path, texts)).collect():
        by_doc[chunk.doc_id].append(chunk)
        by_sequence[chunk.sequence_id].append(chunk)

    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for chunk in sorted(by_doc[doc_id], key=lambda chunk: chunk.start):
            assert (chunk.start, chunk.doc_tokens) == (start, len(token_ids))
            assert chunk.ids_crc32 == zlib.crc32(
                token_ids[start : start + chunk.length].tobytes()
            )
            start += chunk.length
        assert start == len(token_ids)
    total_tokens = 0
    for chunks in by_sequence.values():
        offsets, lengths = zip(
            *sorted((chunk.offset, chunk.length) for chunk in chunks), strict=True
        )
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= 1024
        )
        total_tokens += sum(lengths)
    assert total_tokens / (1024 * len(by_sequence)) > 0.98


def test_sequence_of_size_class_k_has_k_chunks(spark):
    docs_df = make_docs_df(
        spark, [make_unique_text(seed, seed % 23) for seed in range(600)]
    ).coalesce(1)
    sequences = (
        pack_sequences(docs_df, capacity=60, classes=6, end_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    for sequence in sequences[:-6]:
        assert {min(60 // chunk.length, 6) for chunk in sequence.pieces} == {
            len(sequence.pieces)
        }
    for sequence in sequences:
        padding = ids_of(sequence.ids)[sequence.length :]
        assert padding == (
            [] if sequence.length.bit_count() == 1 else [7] * (60 - sequence.length)
        )


def test_sequence_ids_are_unique_across_partitions_and_duplicates_are_preserved(
    spark, tokenizer
):
    rows = [(1, "same text"), (1, "same text"), (None, "no id"), (2, None)] * 5
    sequences_df = pack_sequences(make_docs_df(spark, rows).repartition(6)).coalesce(1)
    chunks = explode_chunks(sequences_df).collect()
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(rows)
    unpacked = Counter(
        (chunk.doc_id, tokenizer.decode(ids_of(chunk.ids)[:-1])) for chunk in chunks
    )
    assert unpacked == Counter((doc_id, text or "") for doc_id, text in rows)
