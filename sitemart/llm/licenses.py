"""Detect license notices with an exact set-containment join of text blocks and templates.

A block matches a template if it contains at least ``min_percent`` of the template's distinct words,
in any order. Words are ranked by ascending corpus frequency, and the prefix, length and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), prune
candidate pairs without false negatives.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A block
ends at a blank line, or at a line break after the end of a sentence, so a hard-wrapped sentence
is not split. Only built-in Spark functions process the corpus, and its text is never shuffled.
"""

import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from sitemart.frames import create_literal_df
from sitemart.llm.frames import stage
from sitemart.llm.license_notices import PHRASES, TEMPLATES

Template = tuple[str, str]
"""A (label, notice text) pair. The text should fit in a single block."""

MIN_MATCH_PERCENT = 85

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = MIN_MATCH_PERCENT,
) -> DataFrame:
    """Return one row per match between a block of ``docs`` (doc_id, text) and a template.

    The output columns are ``doc_id``, ``block`` and ``template`` (zero-based indices), ``label``,
    ``overlap`` (shared word count) and ``containment`` (overlap as a fraction of the template). A
    template without words matches nothing. See ``scan_licenses`` for null and duplicate handling.
    """
    return _match_templates(
        _tokenize_docs(docs, templates, {}), templates, min_percent
    ).drop("row_id")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = MIN_MATCH_PERCENT,
) -> DataFrame:
    """Detect the licenses in each row of ``docs`` (doc_id, text); other columns are ignored.

    ``phrases`` maps phrases to labels. A phrase matches wherever its words appear consecutively,
    even across blocks. The output columns are ``doc_id``, ``n_words`` and:

    - ``places``: the ``start`` (zero-based word offset) and ``label`` of each phrase match;
    - ``labels``: the distinct, sorted labels of those phrases and of each block's best templates.
      Templates are ranked by containment, then overlap, so that CC BY-NC is not also reported as
      CC BY; ties are all included;
    - ``score``: 1 if a phrase matches, otherwise the highest containment of any match, or 0.

    Null or empty text yields no words, no labels and a score of 0. Text is never truncated. Rows
    with a null or duplicate id are scored independently, and empty input produces empty output.
    """
    tokenized = _tokenize_docs(docs, templates, phrases)
    match_score = struct("containment", "overlap")
    block_matches = (
        _match_templates(tokenized, templates, min_percent)
        .groupBy("row_id", "block", match_score.alias("fit"))
        .agg(collect_set("label").alias("labels"))
        .groupBy("row_id", "block")
        .agg(
            max_by("labels", "fit").alias("labels"),
            F.max("fit.containment").alias("best"),
        )
    )
    doc_matches = block_matches.groupBy("row_id").agg(
        flatten(collect_set("labels")).alias("found"), F.max("best").alias("best")
    )
    return tokenized.join(doc_matches, "row_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "places",
        "sort_array(array_union(places.label, coalesce(found, array()))) AS labels",
        "if(size(places) > 0, 1D, coalesce(best, 0D)) AS score",
    )


def _tokenize_wording(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for _, text in templates for word in _tokenize_wording(text)})


def _membership_lambda_sql(values: Sequence[str]) -> str:
    """Build a SQL lambda that tests membership in ``values``.

    Tokenized words need no escaping and are never empty, so empty ``values`` matches nothing.
    """
    return "word -> word IN ('" + "', '".join(values) + "')"


def _places(phrase: str, label: str) -> Column:
    """Return a (start, label) struct for each occurrence of ``phrase`` in the ``words`` column."""
    phrase_words = _tokenize_wording(phrase)
    words = col("words")

    def matches_at(start: Column) -> Column:
        return reduce(
            and_, (get(words, start + i) == word for i, word in enumerate(phrase_words))
        )

    has_all_words = reduce(and_, (array_contains(words, word) for word in phrase_words))
    starts = F.filter(sequence(lit(0), size(words) - 1), matches_at)
    return transform(
        when(has_all_words, starts).otherwise(array()),
        lambda start: struct(
            start.cast("long").alias("start"), lit(label).alias("label")
        ),
    )


def _tokenize_docs(
    docs: DataFrame, templates: Sequence[Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize and match phrases in one pass, keeping only template words in each block."""
    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    blocks = transform(
        split(lowercased, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )
    tokenized = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    empty_matches = array().cast("array<struct<start: long, label: string>>")
    phrase_matches = [
        _places(phrase, label)
        for phrase, label in phrases.items()
        if _tokenize_wording(phrase)
    ]
    in_vocabulary = _membership_lambda_sql(_build_vocabulary(templates))
    return stage(
        tokenized.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            sort_array(concat(empty_matches, *phrase_matches)).alias("places"),
            expr(
                f"transform(blocks, block -> array_distinct(filter(block, {in_vocabulary}))) AS blocks"
            ),
        )
    )


def _match_templates(
    tokenized: DataFrame, templates: Sequence[Template], min_percent: int
) -> DataFrame:
    """Join blocks to templates by set containment.

    The data collected and broadcast is bounded by the size of the templates, not the corpus.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    blocks = tokenized.select(
        "row_id", "doc_id", posexplode("blocks").alias("block", "words")
    )
    word_counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    ranked_words = sorted(
        _build_vocabulary(templates), key=lambda word: word_counts.get(word, 0)
    )
    prefixes = _template_prefixes(templates, ranked_words, min_percent)
    prefix_index = create_literal_df(
        tokenized.sparkSession,
        prefixes,
        "rank int, template int, label string, wanted array<int>, wanted_at int, needed int",
    )
    is_prefix_word = _membership_lambda_sql(
        sorted({ranked_words[entry[0]] for entry in prefixes})
    )
    ranked_words_sql = "array('" + "', '".join(ranked_words) + "')"
    ranks = expr(
        f"sort_array(transform(words, word -> int(array_position({ranked_words_sql}, word) - 1)))"
    )
    probes = (
        blocks.filter(f"exists(words, {is_prefix_word})")
        .select("row_id", "doc_id", "block", ranks.alias("ranks"))
        .select("*", posexplode("ranks").alias("found_at", "rank"))
    )
    length_filter = "size(ranks) >= needed"
    positional_filter = (
        "least(size(ranks) - found_at, size(wanted) - wanted_at) >= needed"
    )
    is_first_shared_word = "NOT arrays_overlap(slice(wanted, 1, wanted_at), ranks)"
    return (
        probes.join(broadcast(prefix_index), "rank")
        .filter(f"{length_filter} AND {positional_filter} AND {is_first_shared_word}")
        .withColumn("overlap", size(array_intersect("wanted", "ranks")))
        .filter("overlap >= needed")
        .withColumn("containment", col("overlap") / size("wanted"))
        .select(
            "row_id", "doc_id", "block", "template", "label", "overlap", "containment"
        )
    )


def _template_prefixes(
    templates: Sequence[Template], ranked_words: Sequence[str], min_percent: int
) -> list[tuple]:
    """Build prefix index entries from each template's rarest words.

    Each prefix is long enough that any matching block must contain at least one of its words.
    """
    word_to_rank = {word: rank for rank, word in enumerate(ranked_words)}
    entries = []
    for template_id, (label, text) in enumerate(templates):
        ranks = sorted({word_to_rank[word] for word in _tokenize_wording(text)})
        min_overlap = -(-min_percent * len(ranks) // 100)
        prefix = ranks[: len(ranks) - min_overlap + 1]
        entries += [
            (rank, template_id, label, ranks, pos, min_overlap)
            for pos, rank in enumerate(prefix)
        ]
    return entries
