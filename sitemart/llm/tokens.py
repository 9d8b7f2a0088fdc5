"""Tokenize texts and split the token IDs into pieces that fit a training sequence."""

from collections.abc import Callable
from itertools import islice, pairwise
from pathlib import Path
from string import ascii_letters, ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode
from tokenizers import Tokenizer

from sitemart.llm.frames import add_columns, to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 750_000

_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\x01"
_PROBE_TEXT = f" It's  12.5%\tsure,\n\nÉté {_WORD_SEPARATOR} <b>x\x0by\x0cz\r\n"

_STOP_PUNCTUATION = ".,"
_FOLDING_PROBE_TEXT = " ".join(
    f"{a}{a}{stop} {a}{stop}{a}" for a in ascii_letters for stop in _STOP_PUNCTUATION
)

_SPACE, _STOP, _OTHER, _SMALL, _CAPITAL = range(5)
_CHARS_BY_CLASS = {
    _SPACE: whitespace,
    _STOP: _STOP_PUNCTUATION,
    _SMALL: ascii_lowercase,
    _CAPITAL: ascii_uppercase,
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, chars in _CHARS_BY_CLASS.items()
            if chr(byte) in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)


class WordCachingEncoder:
    """A ``tokenizers`` wrapper that caches token IDs per word when that does not change the output.

    Caching is exact for tokenizers that drop whitespace and never merge across it, which is checked
    with a probe text. Other tokenizers encode whole texts. IDs are returned as ``TOKEN_ID_DTYPE``
    bytes.

    If the tokenizer itself lowercases and splits off periods and commas, then "Word", "word," and
    "word." all share one cache entry.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        self._divider = self._ids(_WORD_SEPARATOR.encode())
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _PROBE_TEXT.encode().split()]
        )
        full_text_ids = self._ids(_PROBE_TEXT.encode())
        self._by_word = len(self._divider) == 1 and np.array_equal(
            per_word_ids, full_text_ids
        )
        self._fold = self._by_word and _is_folding_invariant(self._tokenizer)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() for text in texts]
        if len(self._cache) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer entries.
            self._cache = dict(islice(self._cache.items(), MAX_CACHED_WORDS // 2))
        words, offsets = _split_words(texts, self._fold)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._recall(distinct_words), pa.large_binary()).take(
            dict_encoded.indices
        )
        empty_separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, ids), empty_separator
        ).to_pylist()

    def _recall(self, words: list[bytes]) -> list[bytes]:
        """Look up the token IDs of distinct words, encoding and caching any cache misses."""
        encoded = list(map(self._cache.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._learn([words[i] for i in batch_indices])
            ):
                encoded[i] = ids
        return encoded

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode and cache words. One batched call costs half as much as one call per word."""
        ids = self._ids(f" {_WORD_SEPARATOR} ".encode().join(words))
        separator_indices = np.flatnonzero(ids == self._divider[0]).tolist()
        if len(separator_indices) == len(words) - 1:
            data = ids.tobytes()
            itemsize = TOKEN_ID_DTYPE.itemsize
            bounds = pairwise([-1, *separator_indices, len(ids)])
            encoded = [
                data[itemsize * (prev_sep + 1) : itemsize * next_sep]
                for prev_sep, next_sep in bounds
            ]
        else:
            encoded = [self._ids(word).tobytes() for word in words]
        self._cache.update(zip(words, encoded))
        return encoded


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split into pieces of up to ``max_tokens``.

    For instruction data, ``prompt`` names a column whose tokens are prepended and excluded from the
    loss. Returns one row per piece with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``loss_tokens``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null or empty text encodes to just ``end_id``, and long text is never truncated. Rows with a
    null or duplicate ID are processed normally, and extra columns are ignored. The tokenizer file
    is read on the driver and broadcast to the executors.
    """
    get_encoder = _make_encoder_getter(docs.sparkSession, tokenizer_file)
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize
    piece_bytes = max_tokens * itemsize

    def encode_batch(texts: list[bytes], prompts: pa.Array) -> dict[str, list]:
        encoded_prompts, encoded_texts = map(
            get_encoder().encode, (prompts.to_pylist(), texts)
        )
        encoded = [
            prompt_ids + text_ids + end_bytes
            for prompt_ids, text_ids in zip(encoded_prompts, encoded_texts)
        ]
        return {
            "prompt_tokens": [
                len(prompt_ids) // itemsize for prompt_ids in encoded_prompts
            ],
            "doc_tokens": [len(ids) // itemsize for ids in encoded],
            "pieces": [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ],
        }

    input_df = docs.select(
        "doc_id",
        "text",
        (to_utf8_bytes(prompt) if prompt else lit(b"")).alias("prompt"),
    )
    schema = "prompt_tokens long, doc_tokens long, pieces array<binary>"
    return (
        add_columns(input_df, encode_batch, schema, "text", "prompt")
        .select(
            "doc_id",
            "prompt_tokens",
            "doc_tokens",
            posexplode("pieces").alias("at", "ids"),
        )
        .selectExpr(
            "doc_id",
            f"at * {max_tokens}L AS start",
            f"length(ids) div {itemsize} AS length",
            "greatest(0, least(length, start + length - prompt_tokens)) AS loss_tokens",
            "doc_tokens",
            "ids",
        )
    )


def _make_encoder_getter(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], WordCachingEncoder]:
    """Return a function that lazily creates and reuses one encoder per Python worker.

    A worker keeps its copy of a broadcast variable across tasks, so storing the encoder there warms
    the word cache once per worker instead of once per task. Results never depend on cache state.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    state_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> WordCachingEncoder:
        worker_state = state_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordCachingEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _split_words(texts: list[bytes], fold: bool) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return all words and each text's word offsets.

    With ``fold``, a period or comma after a letter starts a new word, and an uppercase letter after
    whitespace is lowercased. Letters followed by a non-ASCII character keep their case, because a
    combining mark may compose with only one case.
    """
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8).copy()
    char_classes = np.frombuffer(joined.translate(_CHAR_CLASS_TABLE), np.uint8)
    prev_classes = np.roll(char_classes, 1)
    is_non_space = char_classes != _SPACE
    is_word_start = is_non_space & (prev_classes == _SPACE)
    if fold:
        data[
            is_word_start & (char_classes == _CAPITAL) & (np.roll(data, -1) < 128)
        ] += ord("a") - ord("A")
        is_word_start |= (char_classes == _STOP) & (prev_classes >= _SMALL)
    word_bytes = data[is_non_space]
    offsets = np.append(np.flatnonzero(is_word_start[is_non_space]), len(word_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def _is_folding_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether folded and original text normalize and pre-tokenize to the same pieces.

    Added tokens are matched before those steps, so folding must not be able to create or break a
    match for any of them.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    is_fold_sensitive = (
        token.single_word
        or token.content[0] in ascii_letters
        or {*token.content} & {*_STOP_PUNCTUATION, " "}
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if normalizer is None or pre_tokenizer is None or any(is_fold_sensitive):
        return False

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    folded_words, _ = _split_words([_FOLDING_PROBE_TEXT.encode()], fold=True)
    return pre_tokenize(_FOLDING_PROBE_TEXT) == pre_tokenize(
        b" ".join(folded_words.to_pylist()).decode()
    )
