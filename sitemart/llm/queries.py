"""Predefined corpus jobs over Parquet tables, each with the signature ``job(spark, source_dir)``.

Each job applies one operator with its production settings to a full table and returns a compact
report. Reports use counts and hashes instead of texts, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, length

from sitemart.llm.decontamination import find_contamination
from sitemart.llm.frames import stage, to_utf8_bytes
from sitemart.llm.licenses import scan_licenses
from sitemart.llm.main_text import extract_main_text
from sitemart.llm.near_duplicates import group_near_duplicates
from sitemart.llm.packing import SequenceLimits, pack_sequences
from sitemart.llm.pii import find_personal_data, train_tagger
from sitemart.llm.pii_examples import create_examples_df
from sitemart.llm.pii_patterns import PATTERN_KINDS
from sitemart.llm.quality_ranking import train_classifier
from sitemart.llm.quality_rules import BASE_POLICY, apply_policy, build_ledger
from sitemart.llm.repeats import remove_repeats
from sitemart.llm.sharding import assign_shards
from sitemart.llm.signals import add_quality_signals
from sitemart.llm.tokens import tokenize_into_pieces

IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 = 1"
"""SQL predicate for the holdout set, whose labels are excluded from training to measure accuracy."""

NUM_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's word count in benchmark 13-grams and the benchmark items matched.

    A document is contaminated if at least 5% of its words are covered.
    """
    docs, benchmark_df = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and classify every document with a model trained on the non-holdout labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    signals_df = stage(add_quality_signals(docs).drop("text"))
    train_labels_df = read_table(spark, source_dir, "labels").filter(
        f"NOT ({IS_HELD_OUT})"
    )
    scored_df = train_classifier(signals_df, train_labels_df).score(signals_df)
    return scored_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "int(accepted) AS predicted"
    )


def stratified_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every document a slot in one of 40 shards of equal row count, stratified by source.

    ``size`` is the text length in bytes plus a 16-byte record header. The shard count cannot grow
    without moving rows, so ``grown_shard`` is null.
    """
    records_df = read_table(spark, source_dir, "documents").select(
        "doc_id",
        "source",
        (length(to_utf8_bytes("text")).cast("long") + 16).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(records_df, NUM_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "source"),
    )


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's base licenses (exact phrase matches) and all detected licenses."""
    return scan_licenses(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in 4,096-token sequences and its token id checksum.

    ``tokenizer_dir`` holds the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    limits = SequenceLimits()
    chunks_df = tokenize_into_pieces(
        docs, tokenizer_path, limits.piece_tokens, EOS_TOKEN_ID
    )
    packed_df = pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), limits
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what deduplicating 400-byte substrings removes from and retains in each document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the pattern matches, plus all detected spans."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    tagger = train_tagger(create_examples_df(spark))
    count_exprs = [
        f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_KINDS
    ]
    return find_personal_data(
        read_table(spark, source_dir, "documents"), tagger
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans_sql('pattern_spans')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's main quality signals, failed rules and standard policy result."""
    ledger_df = stage(build_ledger(read_table(spark, source_dir, "documents")))
    return apply_policy(ledger_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "policy", "failure_bits"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every web page, stripping boilerplate and markup."""
    extracted_df = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over sets of 3-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return group_near_duplicates(docs, shingle_words=3, min_percent=90)
