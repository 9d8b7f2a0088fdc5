"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the columns of
``docs``, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from sitemart.llm.decontamination import drop_contaminated
from sitemart.llm.frames import stage
from sitemart.llm.near_duplicates import deduplicate_by_group
from sitemart.llm.pii import redact, train_tagger
from sitemart.llm.pii_examples import create_examples_df
from sitemart.llm.quality_ranking import train_classifier
from sitemart.llm.queries import IS_HELD_OUT, build_packing_plan, read_table
from sitemart.llm.signals import add_quality_signals
from sitemart.storage.scratch import temporary_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. Null text is scored as empty text.

    If ``docs`` lacks positive or negative labels, no model can be trained and all rows are kept.
    """
    labels_df = read_table(spark, sf_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    with temporary_stages():
        signals_df = stage(
            add_quality_signals(docs.select("doc_id", "text")).drop("text")
        )
        return train_classifier(signals_df, labels_df).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on 5-word shingles).

    Documents without words are all kept. Rows with a null id and duplicates of an id are dropped.
    """
    return deduplicate_by_group(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% of their words in benchmark passages. Null and empty text is kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted_df = redact(docs, train_tagger(create_examples_df(spark)))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. Null or empty text yields only an end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    with temporary_stages() as retain:
        for _, stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return retain(final_stage_fn(spark, docs, sf_dir))
