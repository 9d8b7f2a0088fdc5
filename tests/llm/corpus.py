"""Synthetic documents and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitemart.frames import create_literal_df

SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñi ön".split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text in eight-word sentences."""
    tokens = words(num_words, seed)
    sentences = (
        " ".join(tokens[start : start + 8]).capitalize()
        for start in range(0, num_words, 8)
    )
    return " ".join(f"{sentence}." for sentence in sentences)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words in ``text``."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), min(num_edits, len(tokens))):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "... !!! ---",
    "ÉCOLE école İstanbul Kelvin STRAẞE",
    "no break em line \x85 \x1c end",
    "nul\x00byte \x01 and \x7f delete",
    "🙂🙂 区区区 é ́",
    "same line\nsame line\r\nsame line\n\n \n \n",
    "la " * 300,
    "z" * 5_000,
]
LONG_TEXT = generate_text(200_000, 1)
"""A document that exceeds the chunk size used by tasks."""


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts`` with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), SCHEMA).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires escaping."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.na`me")})


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``doc_id`` with nulls last."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    return list(zip(*(column.to_pylist() for column in table.columns[1:])))
