"""Tests for quality metrics against a brute-force reference, and for policies applied to the ledger."""

import pytest

from sitemart.frames import create_literal_df
from sitemart.llm import quality_rules
from sitemart.llm.quality_rules import (
    POLICIES,
    Rule,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    collect_sorted,
    generate_text,
    add_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic texts: a clean baseline and low-quality examples keyed by the rule they violate.
CLEAN_TEXT = generate_text(80, 3)
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(9, 4),
    "repeated_windows": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "many_exclamations": CLEAN_TEXT.replace(" ", "! "),
    "bullet_list": "•" + CLEAN_TEXT.replace(". ", ".\n•"),
    "cut_off_lines": CLEAN_TEXT.replace(". ", "...\n"),
}


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a b c d e",
        "a b c d e a\tb\nc  d e f A b c d e",
        "a a a a a a <p> 5% & $",
        f"{LONG_TEXT}\n{CLEAN_TEXT}\n{CLEAN_TEXT}",
    ]
    ledger_df = build_ledger(
        add_conflicting_columns(documents(spark, texts), "n_words", "failure_bits")
    )
    assert collect_sorted(ledger_df, *BASE_METRIC_COLUMNS) == list(
        map(brute_force.base_measurements, texts)
    )


def test_each_rule_violation_sets_its_own_bit(spark):
    result_df = apply_policy(
        build_ledger(documents(spark, [CLEAN_TEXT, None, *LOW_QUALITY_TEXTS.values()]))
    )
    expected = [
        (True, []),
        (False, ["too_few_words"]),
        *((False, [name]) for name in LOW_QUALITY_TEXTS),
    ]
    assert collect_sorted(result_df, "kept", "failed_rules") == expected


def test_thresholds_are_inclusive_and_no_rows_are_dropped(spark):
    repeated = "one two three four five"
    at_limit, over_limit = (
        f"{repeated} {generate_text(count, 5)} {repeated}" for count in (40, 39)
    )
    rows = [
        (1, at_limit),
        (2, over_limit),
        (2, over_limit),
        (None, generate_text(10, 6)),
    ]
    result_df = apply_policy(build_ledger(create_literal_df(spark, rows, SCHEMA)))
    assert collect_sorted(result_df, "kept") == [(True,), (False,), (False,), (True,)]


def test_ablations_from_stored_ledger_match_leave_one_out_policies(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            CLEAN_TEXT,
            generate_text(20, 7),
            *LOW_QUALITY_TEXTS.values(),
            *EDGE_CASE_TEXTS,
        ],
    )
    ledger_df = quality_rules.write_ledger(docs_df, str(tmp_path / "ledger"))
    rows, expected = ledger_df.collect(), []
    for policy in POLICIES:
        failed_rules = [
            {r for r in policy.rules if row.failure_bits >> r.bit & 1} for row in rows
        ]
        for rule in policy.rules:
            recovered_word_counts = [
                row.n_words for row, rules in zip(rows, failed_rules) if rules == {rule}
            ]
            counts = (
                sum(rule in rules for rules in failed_rules),
                len(recovered_word_counts),
                sum(recovered_word_counts),
            )
            expected.append(
                (policy.version, rule.name, *counts, failed_rules.count(set()))
            )
    assert compute_rule_ablations(ledger_df).collect() == expected
    kept_counts = [
        apply_policy(ledger_df, policy).filter("kept").count() for policy in POLICIES
    ]
    assert kept_counts == [7, 2, 1]


def test_empty_input_returns_empty_ledger_and_zero_ablation_counts(spark):
    ledger_df = build_ledger(documents(spark, []))
    assert ledger_df.collect() == []
    assert {row[2:] for row in compute_rule_ablations(ledger_df).collect()} == {
        (0, 0, 0, 0)
    }


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="share a bit"):
        build_ledger(
            documents(spark, []), [Rule(1, "one", "true"), Rule(1, "other", "false")]
        )
