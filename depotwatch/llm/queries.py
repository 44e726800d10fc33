"""Queries that run each corpus operator on a directory of tables and summarize the results as counts and digests.

The reports are small enough to store for every run of a corpus and to compare across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.llm.columns import sanitize_text, split_words
from depotwatch.llm.decontamination import find_contamination
from depotwatch.llm.main_text import extract_main_text
from depotwatch.llm.packing import pack_sequences, explode_chunks
from depotwatch.llm.pii import RULE_BASED_KINDS, find_pii
from depotwatch.llm.quality import evaluate_quality
from depotwatch.llm.secret_scan import PATTERN_KINDS, find_secrets
from depotwatch.llm.sharding import shuffle_into_shards
from depotwatch.llm.simhash import near_duplicate_groups
from depotwatch.llm.substrings import remove_repeated_passages
from depotwatch.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules

# URL filtering rules for the crawl, as (host, path, verdict) tuples.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it is too short or repetitive (``base_failed``), and whether it is kept."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["words", "repeated_word_share"])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 1,024-token training sequences."""
    return build_chunk_report(pack_sequences(read_table(spark, data_dir, "documents")))


def build_chunk_report(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk in the packed sequences, with a checksum in place of its token ids."""
    return explode_chunks(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def feistel_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot after shuffling into eight shards balanced by row count."""
    text_bytes = sanitize_text("text").cast("binary")
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards=8
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow or block each page, and the matching rule. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept", split_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the pattern-based kinds."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned, F.col("secrets"), PATTERN_KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the rule-based kinds."""
    scanned = find_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(scanned, F.col("personal_data"), RULE_BASED_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and digest of the matching items."""
    scanned = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _build_span_report(
    scanned: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )
