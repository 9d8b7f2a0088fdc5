"""Group near duplicates with an exact, pigeonhole-based Jaccard similarity join on word shingles.

The join has no false negatives, yet avoids enumerating all pairs within a duplicate group:

1. ``screening`` rules out documents that share too few segments with any other document.
2. Documents with identical shingle sets are collapsed to one representative.
3. Each representative probes a few segments and is verified against the most central sets that
   contain them (their leaders). This connects most members of any large group at linear cost.
4. All segments and deletion neighbourhoods are indexed (see ``segments``). Posting lists confined
   to one group are dropped. Each set probes the lists with the fewest entries from other groups,
   and all resulting cross-group candidates are verified.

Verification compares the shingles themselves, not their hashes. Join inputs are materialized so
that adaptive query execution can split partitions skewed by a hot signature or leader.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from sitemart.llm.frames import add_columns, column, stage, to_utf8_bytes
from sitemart.llm.screening import screen_candidates
from sitemart.llm.segments import (
    DEEP_SEGMENT_INTERVAL,
    SKETCH_WORDS,
    Segments,
    SimilarityConfig,
)
from sitemart.llm.words import offsets_from_sizes
from sitemart.operators.dedup import get_latest_per_key, top_n_per_key
from sitemart.operators.graph import find_component_roots
from sitemart.storage.scratch import temporary_stages

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

_LEADERS_TRIED = 2
_INDEX_ENTRY_SCHEMA = "signature long, segment int, deleted boolean, guest boolean"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. Words are split on
    ASCII whitespace, with A-Z lowercased. A document's set is the distinct shingles of its entire
    ``text``; text shorter than ``shingle_words`` forms a single shingle. Two documents are
    connected if their Jaccard similarity is at least ``min_percent`` (inclusive).

    Null or blank text has an empty set and matches nothing. Rows with a null id are dropped, and
    for duplicate ids the row whose text sorts last is used. Other columns are ignored, and empty
    input produces empty output.
    """
    similarity = SimilarityConfig(shingle_words, min_percent)
    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).dropna()
    with temporary_stages() as persist_result:
        screened = stage(screen_candidates(texts, similarity))
        candidates = screened.filter("digest IS NOT NULL")
        representatives = stage(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        sets = stage(
            candidates.withColumnRenamed("doc_id", "node").join(
                representatives, "node", "semi"
            )
        )
        initial_groups = find_component_roots(
            _verified(_build_leader_pairs(sets, similarity), sets, similarity)
        )
        group_id = coalesce("parent", "node")
        members = sets.join(initial_groups, "node", "left").withColumn(
            "group", group_id
        )
        cross_group_edges = _verified(
            _find_cross_group_pairs(members, sets, similarity), sets, similarity
        )
        roots = find_component_roots(cross_group_edges).toDF("group", "root")
        grouped = (
            candidates.join(representatives, "digest")
            .join(initial_groups, "node", "left")
            .withColumn("group", group_id)
            .join(roots, "group", "left")
            .selectExpr("doc_id", "n_shingles", "coalesce(root, group) AS component_id")
        )
        singletons = screened.filter("digest IS NULL").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return persist_result(grouped.union(singletons))


def deduplicate_by_group(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the row with the smallest id in each ``group_near_duplicates`` group, unchanged.

    Documents without words are all kept. Rows with a null id are dropped, and only one row is kept
    per id.
    """
    groups = group_near_duplicates(docs, shingle_words, min_percent)
    rows = docs.select(
        "doc_id", "text", struct(*map(column, docs.columns)).alias("row")
    )
    compact_rows = rows.withColumn(
        "row", col("row").withField("text", lit(None).cast("string"))
    )
    deduplicated = get_latest_per_key(compact_rows, ["doc_id"], "text").join(
        groups.filter("doc_id = component_id"), "doc_id", "semi"
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _candidate_filter_sql(similarity: SimilarityConfig) -> str:
    """Build a SQL predicate that prunes pairs by the sizes and sketches in ``a`` and ``b``."""
    percent = similarity.percent
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_WORDS)
    )
    min_distance = f"greatest({hamming_distance}, abs(a.n_shingles - b.n_shingles))"
    return f"{100 + percent} * {min_distance} <= {100 - percent} * (a.n_shingles + b.n_shingles)"


def _select_sketches(sets: DataFrame, key: str, name: str) -> DataFrame:
    return sets.select(
        col("node").alias(key), struct("n_shingles", "sketch").alias(name)
    )


def _build_leader_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the most frequent leaders of its seed signatures.

    A signature's leader is the set with the lowest ``own_segments`` among those that share it.
    """
    seeds = sets.select("node", "own_segments", explode("seeds").alias("signature"))
    leaders = seeds.groupBy("signature").agg(
        expr("min((own_segments, node)).node AS other"), count("*").alias("holders")
    )
    seed_matches = seeds.join(stage(leaders.filter("holders > 1")), "signature").filter(
        "node <> other"
    )
    match_counts = seed_matches.groupBy("node", "other").count()
    return (
        top_n_per_key(
            match_counts, ["node"], [desc("count"), "other"], _LEADERS_TRIED, "choice"
        )
        .join(_select_sketches(sets, "node", "a"), "node")
        .join(_select_sketches(sets, "other", "b"), "other")
        .filter(_candidate_filter_sql(similarity))
        .selectExpr("node", "other", "node AS group", "other AS other_group")
    )


def _build_inverted_index(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one index entry per segment of each set, and per deletion from a deep segment."""

    def build_entries(texts: list[bytes]) -> dict[str, pa.Array]:
        sets, parts = similarity.hashed_sets(texts), []
        for guest in (False, True):
            segments = Segments(similarity, sets, guest)
            full_segments = np.arange(len(segments.owners)), segments.signatures
            for deleted, (indices, signatures) in (
                (False, full_segments),
                (True, segments.deletions()),
            ):
                flags = np.full(len(indices), deleted), np.full(len(indices), guest)
                segment_numbers = segments.numbers[indices].astype(np.int32)
                parts.append(
                    (segments.owners[indices], signatures, segment_numbers, *flags)
                )
        row_indices, *columns = map(np.concatenate, zip(*parts))
        order = np.argsort(row_indices, kind="stable")
        field_names = ["signature", "segment", "deleted", "guest"]
        structs = pa.StructArray.from_arrays(
            [values[order] for values in columns], field_names
        )
        offsets = offsets_from_sizes(np.bincount(row_indices, minlength=len(texts)))
        return {
            "entries": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
        }

    with_entries = add_columns(
        members, build_entries, f"entries array<struct<{_INDEX_ENTRY_SCHEMA}>>", "text"
    )
    return with_entries.select("node", "group", "spare_probes", inline("entries"))


def _find_cross_group_entries(index: DataFrame) -> DataFrame:
    """Return the entries of posting lists that span groups, with statistics for probe allocation.

    ``outsider`` flags entries outside their list's largest group. ``strangers`` and
    ``near_strangers`` count the full segments and the deletion variants, respectively, that an
    entry could be paired with in its list.
    """
    posting_lists = index.groupBy("signature").agg(
        expr("min(group) < max(group) AND NOT every(deleted) AS contested")
    )
    entries = stage(
        index.join(stage(posting_lists.filter("contested")), "signature", "semi")
    )
    group_counts = entries.groupBy("signature", "group").agg(
        expr("count_if(NOT deleted) AS whole"), expr("count_if(deleted) AS near")
    )
    signature_totals = group_counts.groupBy("signature").agg(
        expr("max((whole + near AS size, group, whole, near)) AS largest"),
        F.sum("whole").alias("whole"),
        F.sum("near").alias("near"),
    )
    return stage(
        entries.join(stage(signature_totals), "signature").selectExpr(
            *entries.columns,
            "group <> largest.group AS outsider",
            "whole - if(outsider, int(NOT deleted), largest.whole) AS strangers",
            "near - if(outsider, int(deleted), largest.near) AS near_strangers",
        )
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Select each set's lookups in its own band, skipping the ``spare_probes`` most expensive.

    A segment's first probe looks it up among full segments. The second looks it up among deletion
    variants, and its deletion variants among full segments. The second probe's cost includes the
    first's, and it is skipped first because it guarantees nothing on its own. Zero-cost probes have
    no candidates, so they produce no rows.
    """
    is_deep_segment = f"segment % {DEEP_SEGMENT_INTERVAL} = 0 AND NOT deleted"
    lookups = entries.filter("NOT guest AND strangers + near_strangers > 0").selectExpr(
        "*",
        f"stack(2, false, strangers, true, if({is_deep_segment}, near_strangers, NULL)) "
        "AS (among_deleted, met)",
    )
    probes = lookups.dropna(subset="met").withColumn(
        "second", expr("deleted OR among_deleted")
    )
    cost = F.sum("met").over(Window.partitionBy("node", "segment").orderBy("second"))
    cost_desc_window = Window.partitionBy("node").orderBy(
        desc("cost"), "segment", desc("second")
    )
    return (
        probes.repartition("node")
        .withColumn("cost", cost)
        .withColumn("dearness", dense_rank().over(cost_desc_window))
        .filter("dearness > spare_probes AND met > 0")
        .selectExpr(
            "signature", "among_deleted AS deleted", "node", "group", "outsider"
        )
    )


def _find_cross_group_pairs(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs of sets from different groups, probing from the smaller set.

    Members of a posting list's largest group join only to entries outside that group, so they are
    never paired with each other.
    """
    entries = _find_cross_group_entries(
        stage(_build_inverted_index(members, similarity))
    )
    probes = stage(
        _allocate_probes(entries).join(_select_sketches(sets, "node", "a"), "node")
    )
    postings = (
        entries.join(stage(probes.select("signature").distinct()), "signature", "semi")
        .selectExpr(
            "signature", "deleted", "outsider", "node AS other", "group AS other_group"
        )
        .join(_select_sketches(sets, "other", "b"), "other")
    )
    outsider_join_key = explode(expr("if(outsider, array(true, false), array(true))"))
    smaller_first = (
        "a.n_shingles < b.n_shingles OR a.n_shingles = b.n_shingles AND node < other"
    )
    return (
        probes.withColumn("outsider", outsider_join_key)
        .join(postings, ["signature", "deleted", "outsider"])
        .filter(
            f"group <> other_group AND ({smaller_first}) AND {_candidate_filter_sql(similarity)}"
        )
        .select("node", "other", "group", "other_group")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, parent) edges between the groups of pairs that meet the Jaccard threshold."""

    def verify_batch(
        texts: list[bytes], other_texts: pa.Array
    ) -> dict[str, list[bool]]:
        match_flags = []
        cached_text = None
        other_shingles = set()
        for text, other_text in zip(texts, other_texts.to_pylist()):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = similarity.shingles(other_text)
            shingles = similarity.shingles(text)
            overlap = len(shingles & other_shingles)
            match_flags.append(
                100 * overlap
                >= similarity.percent * (len(shingles) + len(other_shingles) - overlap)
            )
        return {"linked": match_flags}

    texts = sets.select("node", "text")
    pairs_with_text = (
        stage(pairs)
        .join(texts, "node")
        .join(texts.toDF("other", "other_text"), "other")
    )
    matches = add_columns(
        pairs_with_text, verify_batch, "linked boolean", "text", "other_text"
    ).filter("linked")
    edge_exprs = (
        "greatest(group, other_group) AS node",
        "least(group, other_group) AS parent",
    )
    return stage(matches.selectExpr(*edge_exprs).distinct())
