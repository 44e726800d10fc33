from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from depotwatch.llm.packing import explode_chunks
from depotwatch.llm.vocabularies import vocabulary_path
from depotwatch.scratch import fresh_path, workspace
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_unique_text,
    write_corpus,
)

QUESTION = make_unique_text(100, 20)
# Dummy token, not a real credential.
TEXT_WITH_SECRET = f"{make_unique_text(4, 40)} token=0123456789abcdef"
REDACTED = f"{make_unique_text(4, 40)} [REDACTED]"
CORPUS = {
    1: make_unique_text(1, 200),
    2: "buy now " * 50,
    3: make_unique_text(1, 200).replace("the", "The"),
    4: TEXT_WITH_SECRET,
    5: f"{make_unique_text(5, 40)} {QUESTION}",
    6: None,
    7: make_unique_text(7, 3000),
    8: make_unique_text(7, 3000) + " end",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), list(CORPUS.items()), [(0, QUESTION)]
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = make_docs_df(spark, list(CORPUS.items()))
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output = stage(spark, docs_df, data_dir).toArrow().sort_by("doc_id")
        assert output.schema == DOCUMENT_SCHEMA
        doc_ids_by_stage.append(output["doc_id"].to_pylist())
        docs_df = spark.createDataFrame(output)
    assert doc_ids_by_stage == [[1, 3, 4, 5, 7, 8], [1, 4, 5, 7], [1, 4, 7], [1, 4, 7]]
    assert output["text"].to_pylist() == [CORPUS[1], REDACTED, CORPUS[7]]
    assert output["n_chars"].to_pylist() == [
        len(CORPUS[1]),
        len(REDACTED),
        len(CORPUS[7]),
    ]


def test_run_packs_cleaned_texts_and_removes_intermediate_output(spark, data_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    cleaned = {1: CORPUS[1], 4: REDACTED, 7: CORPUS[7]}
    with workspace(spark):
        token_counts = dict(
            corpus_pipeline.run(spark, data_dir)
            .groupBy("doc_id")
            .sum("length")
            .collect()
        )
        assert (
            len(
                list(
                    Path(fresh_path(spark).removeprefix("file:")).parent.rglob(
                        "_SUCCESS"
                    )
                )
            )
            == 1
        )
    assert token_counts == {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in cleaned.items()
    }


def test_cli_writes_sequences_that_decode_to_cleaned_texts(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, f"{tmp_path}/sequences"]
    )
    corpus_pipeline.main()
    chunks_df = (
        explode_chunks(spark.read.parquet(f"{tmp_path}/sequences"))
        .filter("doc_id = 4")
        .orderBy("start")
    )
    token_ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks_df.collect()), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).decode(token_ids[:-1])
        == REDACTED
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [8, 20, 20, None]),
        ("simhash_near_dedup", [0, *range(3, 9), 20, None]),
        ("benchmark_decontamination", [*range(9), 20, 20, None]),
        ("secret_scan", [*range(9), 20, 20, None]),
        ("packing", [*range(9), 20, 20, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, data_dir, name, kept):
    extra_columns = dict.fromkeys(
        ["kept", "identity", "fingerprint", "scan", "secrets", "original", "start"],
        F.lit("mine"),
    )
    rows = [
        *EDGE_CASE_TEXTS,
        (20, make_unique_text(20, 30)),
        (20, make_unique_text(20, 30)),
        (None, make_unique_text(21, 30)),
    ]
    docs_df = make_docs_df(spark, rows).withColumns(extra_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    actual = (
        result_df.filter("start = 0").collect()
        if name == "packing"
        else result_df.collect()
    )
    assert Counter(row.doc_id for row in actual) == Counter(kept)
    assert name == "packing" or (
        result_df.columns == docs_df.columns and set(actual) <= set(docs_df.collect())
    )
