"""End-to-end tests for the built-in corpus jobs and pipeline."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sitemart.llm import frames, queries, statements
from sitemart.operators import numbering
from tests.comparison import assert_tables_equal, connect, plan
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
)


def read_texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def write(data_dir, name, **columns):
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


@pytest.fixture
def checksum(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))

    def checksum_first_chunk(text):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        return zlib.crc32(np.array(token_ids[:4096], "<u4"))

    return checksum_first_chunk


@pytest.fixture
def planted(tmp_path):
    """Write 20 clean documents, then low-quality, duplicate, contaminated and PII examples."""
    clean = [generate_text(100 + n, n) for n in range(20)]
    question = generate_text(30, 50)
    low_quality = [
        generate_text(80, 60 + n).upper().replace(" ", "!! ") for n in range(8)
    ]
    duplicates = [clean[0], clean[1].replace(" ", " yes ", 1)]
    texts = [
        *clean,
        *low_quality,
        *duplicates,
        f"{generate_text(70, 51)} {question}",
        f"{generate_text(99, 52)} a@b.org",
    ]
    write(
        tmp_path,
        "documents",
        doc_id=range(32),
        text=texts,
        n_chars=list(map(len, texts)),
    )
    write(tmp_path, "labels", doc_id=range(8, 26), quality=[1] * 12 + [0] * 6)
    write(tmp_path, "benchmark", item_id=[1], text=[question])
    return tmp_path


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates"],
)
def test_job_matches_reference_sql(spark, tiny_dir, job, statement):
    with connect(tiny_dir) as connection:
        assert_tables_equal(
            job(spark, tiny_dir), connection.sql(statement).to_arrow_table()
        )


def test_held_out_documents_are_classified_accurately(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "labels")
    predictions = (
        queries.quality_scores(spark, small_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in predictions if row.held_out and row.quality == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, planted):
    baseline = collect_sorted(
        queries.quality_scores(spark, str(planted)), "held_out", "score"
    )
    flipped_labels = [int(n < 20) ^ baseline[n][0] for n in range(8, 26)]
    write(planted, "labels", doc_id=range(8, 26), quality=flipped_labels)
    assert (
        collect_sorted(queries.quality_scores(spark, str(planted)), "held_out", "score")
        == baseline
    )


@pytest.mark.parametrize("job", [queries.stratified_shards, queries.license_labels])
def test_sharding_and_license_scans_avoid_python_udfs_and_single_partition(
    spark, tiny_dir, monkeypatch, job
):
    plans = []
    original_materialize = frames.materialize

    def materialize_spy(df, **kwargs):
        plans.append(plan(df))
        return original_materialize(df, **kwargs)

    for module in (frames, numbering):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    plans.append(plan(job(spark, tiny_dir)))
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD|SinglePartition", "".join(plans)
    )


def test_shards_include_size_and_checksum_of_every_document(spark, tiny_dir):
    actual = collect_sorted(
        queries.stratified_shards(spark, tiny_dir), "size", "text_crc32", "shard"
    )
    encoded = [text.encode() for text in read_texts(tiny_dir)]
    assert [row[:2] for row in actual] == [
        (len(data) + 16, zlib.crc32(data)) for data in encoded
    ]
    assert {row[2] for row in actual} == set(range(40))


def test_repeated_passages_match_brute_force(spark, tiny_dir):
    actual = collect_sorted(
        queries.repeated_passages(spark, tiny_dir), "kept_sha256", "n_spans"
    )
    expected = brute_force.remove_repeated_spans(read_texts(tiny_dir), 400)
    assert actual == [
        (sha256(deduplicated).hexdigest(), n_spans)
        for deduplicated, n_spans in expected
    ]


def test_pii_detection_includes_every_reference_span(spark, tiny_dir):
    actual = collect_sorted(
        queries.personal_data(spark, tiny_dir), "n_email", "base_sha256", "spans"
    )
    for text, (n_email, digest, spans) in zip(
        read_texts(tiny_dir), actual, strict=True
    ):
        base_spans = [
            ":".join(map(str, span)) for span in brute_force.pattern_spans(text)
        ]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert n_email == ",".join(base_spans).count("email") and set(
            base_spans
        ) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", text)


def test_documents_failing_a_base_rule_are_rejected(spark, tiny_dir):
    actual = collect_sorted(
        queries.rule_verdicts(spark, tiny_dir), "base_failed", "kept"
    )
    metrics = map(brute_force.base_measurements, read_texts(tiny_dir))
    assert [row[0] for row in actual] == [
        n_words < 10 or 5 * n_repeated > n_words for n_words, *_, n_repeated in metrics
    ]
    assert set(actual) == {(True, False), (False, False), (False, True)}


def test_page_texts_extracts_article_content(spark, tiny_dir):
    text_by_page_id = dict(
        queries.page_texts(spark, tiny_dir).select("page_id", "text").collect()
    )
    for page in pq.read_table(f"{tiny_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = html.unescape(re.sub("<.*?>", " ", article))
        assert text_by_page_id[page["page_id"]].split() == expected.split()


def test_pipeline_applies_every_stage(spark, planted, checksum):
    texts = read_texts(planted)
    expected = dict(enumerate(texts[:20])) | {
        31: texts[31].replace("a@b.org", "[EMAIL]")
    }
    chunks = (
        corpus_pipeline.run(spark, str(planted)).select("doc_id", "ids_crc32").collect()
    )
    assert dict(chunks) == {doc_id: checksum(text) for doc_id, text in expected.items()}


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name, function):
    texts = [None, "", LONG_TEXT, generate_text(50, 2)]
    edge_case_df = documents(spark, texts).replace(1, None, "doc_id")
    docs_df = add_conflicting_columns(
        edge_case_df.union(edge_case_df),
        "row",
        "score",
        "spans",
        "component_id",
        "length",
    )
    result_df = function(spark, docs_df, str(planted))
    if name == "packing":
        assert result_df.where("start = 0").count() == 8
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.count() == (3 if name == "near_duplicates" else 8)
    assert function(spark, docs_df.limit(0), str(planted)).collect() == []
