"""Exact round-trip tests for tokenization, chunking and sequence packing."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sitemart.frames import create_literal_df
from sitemart.llm import tokens
from sitemart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_sequences,
    place_by_dot_product,
)
from sitemart.llm.tokens import TOKEN_ID_DTYPE, WordCachingEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

CHUNK_SCHEMA = "doc_id long, start long, length long, loss_tokens long"
WHITESPACE_PRE_TOKENIZER = pre_tokenizers.Sequence(
    [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)]
)


@pytest.fixture
def vocabulary(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


def collect_sequences(packed_df):
    sequences = defaultdict(list)
    for chunk in sorted(
        packed_df.collect(), key=lambda chunk: (chunk.offset, chunk.length or 0)
    ):
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset == sum(previous.length or 0 for previous in sequence)
        sequence.append(chunk)
    return list(sequences.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 10)
    rng = random.Random(0)
    symbols = [*"aZé'sΣ1.! \n\t\x01\x1ć 区", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(2_000, 1)]
    texts += ["".join(rng.choices(symbols, k=30)) for _ in range(300)]
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = WordCachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in texts:
        (ids,) = encoder.encode([text.encode()])
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == expected


def test_word_is_tokenized_once_regardless_of_capitalization_or_punctuation(
    vocabulary, monkeypatch
):
    encoder = WordCachingEncoder(Tokenizer.from_file(vocabulary).to_str())
    cache_misses = []
    original_learn = WordCachingEncoder._learn

    def learn_spy(self, words):
        cache_misses.extend(words)
        return original_learn(self, words)

    monkeypatch.setattr(WordCachingEncoder, "_learn", learn_spy)
    encoder.encode([b"Gravel, gravel. Sand", b"sand, Gravel."])
    encoder.encode([b"Sand. gravel,"])
    assert sorted(cache_misses) == [b",", b".", b"gravel", b"sand"]


@pytest.mark.parametrize(
    "alter",
    [
        lambda tokenizer: None,
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(tokenizer, "pre_tokenizer", WHITESPACE_PRE_TOKENIZER),
        lambda tokenizer: tokenizer.add_special_tokens(["Ja"]),
        lambda tokenizer: tokenizer.add_special_tokens(["1a."]),
    ],
    ids=["as_given", "cased", "stops_stay_on", "added_capital", "added_stop"],
)
def test_batch_encoding_matches_tokenizer_on_capitalization_and_punctuation(
    vocabulary, alter
):
    # Synthetic text: uppercase and punctuation next to combining marks, contractions and special tokens.
    symbols = [
        *"aJISs'.,!1éΣ   \n\x01\u030c\u0307\xa0",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(3_000)]
    alter(tokenizer)
    encoder = WordCachingEncoder(tokenizer.to_str())
    for batch in ([], ["", " "], texts):
        encoded = encoder.encode([text.encode() for text in batch])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(generate_text(3 * n, n) for n in range(150)),
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "ids", "prompt", "at")
    limits = SequenceLimits(500, 9, 500)
    chunks_df = tokenize_into_pieces(docs_df, vocabulary, limits.piece_tokens, end_id=2)
    actual_chunks, padding = defaultdict(dict), 0
    for sequence in assemble_sequences(
        pack_sequences(chunks_df, limits, 600), limits, 7
    ).collect():
        ids, num_tokens = (
            np.frombuffer(sequence.input_ids, TOKEN_ID_DTYPE).tolist(),
            sequence.n_tokens,
        )
        assert ids[num_tokens:] == [7] * (
            0 if num_tokens.bit_count() == 1 else 500 - num_tokens
        )
        padding += len(ids) - num_tokens
        for chunk in sequence.segments:
            actual_chunks[chunk.doc_id][chunk.start] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    expected_chunks = [
        {start: ids[start : start + 500] for start in range(0, len(ids), 500)}
        for ids in expected_ids
    ]
    assert actual_chunks == dict(enumerate(expected_chunks)) and padding < 0.01 * sum(
        map(len, expected_ids)
    )


def test_prompt_tokens_are_excluded_from_loss(spark, vocabulary):
    # The instructions and answers are synthetic.
    rows = [(1, "say a b c d", "a b c d"), (2, None, "yes")]
    examples_df = create_literal_df(
        spark, rows, "doc_id long, instruction string, text string"
    )
    chunks_df = tokenize_into_pieces(
        examples_df, vocabulary, 4, 2, prompt="instruction"
    )
    actual = sorted(
        chunks_df.select("doc_id", "start", "length", "loss_tokens").collect()
    )
    assert actual == [(1, 0, 4, 0), (1, 4, 4, 3), (1, 8, 2, 2), (2, 0, 2, 2)]


def test_packing_is_within_limits_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [rng.choice((3, 10, 30, 60)) for _ in range(900)]
    rows = [
        (n, 0, length, rng.randint(0, min(length, 45)))
        for n, length in enumerate(lengths)
    ]
    chunks_df = create_literal_df(spark, rows, CHUNK_SCHEMA)
    limits = SequenceLimits(100, 5, 45)
    sequences = collect_sequences(pack_sequences(chunks_df, limits, 300))
    totals = [
        (sum(c.length for c in s), len(s), sum(c.loss_tokens for c in s))
        for s in sequences
    ]
    capacity = np.array([100, 5, 45])
    assert (np.array(totals) <= capacity).all() and sum(map(len, sequences)) == 900
    assert len(sequences) <= 1.25 * (np.sum(totals, axis=0) / capacity).max()
    repartitioned_sequences = collect_sequences(
        pack_sequences(chunks_df.repartition(7), limits, 300)
    )
    assert sorted(repartitioned_sequences) == sorted(sequences)


def test_dot_product_packing_selects_best_fit_for_remaining_capacity():
    demands = np.array([[6, 3, 4, 1], [6, 3, 1, 4]])
    bins, offsets = place_by_dot_product(demands, np.array([10, 10]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 0, 1, 1], [0, 6, 0, 4])


def test_null_oversized_and_duplicate_chunks_are_each_packed_once(spark):
    rows = [(None, None, None, None), (1, 0, 99, 0), *[(2, 0, 5, 5)] * 40]
    chunks_df = add_conflicting_columns(
        create_literal_df(spark, rows, CHUNK_SCHEMA), "offset", "pool", "piece", "count"
    )
    sequences = collect_sequences(
        pack_sequences(chunks_df, SequenceLimits(10, 3, 10), pool_size=10)
    )
    assert sum(map(len, sequences)) == 42
    assert [
        len(s) for s in sequences if sum(chunk.length or 0 for chunk in s) > 10
    ] == [1]
    assert (
        len({s[0].sequence_id % 5 for s in sequences}) == 5
    ), "copies are dealt to all pools"


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_sequences(
            tokenize_into_pieces(documents(spark, []), vocabulary, 8, 2)
        ).collect()
        == []
    )
