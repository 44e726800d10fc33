"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.llm.columns import unique_column_name
from depotwatch.llm.decontamination import drop_contaminated
from depotwatch.llm.packing import pack_sequences
from depotwatch.llm.quality import drop_low_quality
from depotwatch.llm.queries import build_chunk_report, read_table
from depotwatch.llm.secret_scan import redact_secrets
from depotwatch.llm.simhash import drop_near_duplicates
from depotwatch.scratch import Scratch, workspace
from depotwatch.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id from each group of exact and near duplicates.

    Null and empty texts form one group, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the redacted rows. All other rows are unchanged."""
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("text") != F.col(original_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return one row per chunk. Null text is treated as empty."""
    return build_chunk_report(pack_sequences(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` except the last to the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor does not force a
    completed stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    (_, final_stage), output_scratch = STAGES[-1], Scratch(spark)
    with workspace(spark):
        return output_scratch.save(final_stage(spark, clean(spark, sf_dir), sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new Parquet folder for the packed sequences")
    args, spark = parser.parse_args(), build_session()
    with workspace(spark):
        pack_sequences(clean(spark, args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
