"""Heuristic quality rules, with failures recorded as a bitmask per document.

The texts are scanned once. Their quality signals and one bit per failed rule are stored in a ledger
table that is a tiny fraction of the corpus size. A policy is a mask over those bits, so applying
another policy version or running a rule ablation never rescans the texts.

Most thresholds come from Rae et al., "Scaling Language Models" (2021), appendix A.1.1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    getbit,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from sitemart.llm.signals import SIGNALS, add_quality_signals


@dataclass(frozen=True)
class Rule:
    """A quality rule whose failure condition, ``fails``, is a SQL predicate over ``SIGNALS``.

    Persisted ledgers depend on ``bit``: assign a new bit when a rule changes and never reuse one.
    """

    bit: int
    name: str
    fails: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError(f"The bit of {self.name} must be from 0 to 62")


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass all of the policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(3, "many_symbols", "10 * n_symbols > n_words"),
    Rule(4, "few_letter_words", "100 * n_letter_words < 60 * n_words"),
    Rule(5, "shouting", "100 * n_capitals > 30 * word_chars"),
    Rule(6, "many_exclamations", "4 * n_exclamations > n_words"),
    Rule(7, "duplicate_line_words", "100 * n_dup_line_words > 20 * n_words"),
    Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "short", "n_words < 50"),
    Rule(11, "overlong", "n_words > 100000"),
    Rule(12, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(13, "dominant_word", "100 * n_top_word > 20 * n_words"),
    Rule(14, "many_digits", "100 * n_digits > 30 * word_chars"),
    Rule(15, "unpunctuated", "100 * n_ended_lines < 12 * n_lines"),
)

BASE_POLICY = Policy("base-1", RULES[:2])
STANDARD_POLICY = Policy("standard-1", RULES[:10])
STRICT_POLICY = Policy("strict-1", RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the quality signals and ``failure_bits`` for each row of ``docs``.

    Long texts are not truncated. A null or blank text has no words and fails only the length
    rules. Null and duplicate ids are passed through, other columns are ignored, and empty input
    gives an empty ledger. A value exactly at a threshold passes.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("Two rules share a bit")
    bitmask_sql = " | ".join(
        ["0L", *(f"if({rule.fails}, {1 << rule.bit}L, 0L)" for rule in rules)]
    )
    signals_df = add_quality_signals(docs.select("doc_id", "text"))
    return signals_df.selectExpr("doc_id", *SIGNALS, f"{bitmask_sql} AS failure_bits")


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the ledger for ``docs`` as Parquet to the new directory ``path`` and read it back."""
    ledger_df = build_ledger(docs, rules)
    ledger_df.write.parquet(path)
    return docs.sparkSession.read.schema(ledger_df.schema).parquet(path)


def apply_policy(ledger_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and the names of the ``failed_rules``."""
    failed_rule_names = [
        when(getbit("failure_bits", lit(rule.bit)) == 1, rule.name)
        for rule in policy.rules
    ]
    return ledger_df.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": array_compact(
                array(*failed_rule_names).cast("array<string>")
            ),
        }
    )


def compute_rule_ablations(
    ledger_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the effect of removing each rule, with one row per ``policy`` and ``rule``.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` counts those that fail no
    other rule in the policy and would pass without it, and ``words_regained`` is their word count.
    ``n_kept`` counts the documents that already pass the policy. An empty ledger gives zeros.
    """
    bitmask_counts_df = ledger_df.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_matching(
        value_col: str, mask: int, expected_bits: int, alias: str
    ) -> Column:
        is_match = col("failure_bits").bitwiseAND(mask) == expected_bits
        return zeroifnull(F.sum(when(is_match, col(value_col)))).alias(alias)

    reports = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            sum_matching("documents", 1 << rule.bit, 1 << rule.bit, "n_failed"),
            sum_matching("documents", policy.mask, 1 << rule.bit, "n_regained"),
            sum_matching("words", policy.mask, 1 << rule.bit, "words_regained"),
            sum_matching("documents", policy.mask, 0, "n_kept"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return bitmask_counts_df.select(array(*reports).alias("reports")).select(
        inline("reports")
    )
