"""Tests for row-level comparison of two report versions."""

from sitemart.frames import create_literal_df
from sitemart.operators.aggregate import compare_versions, summarize
from tests.comparison import assert_rows_equal, plan, count_shuffles_with_column


def test_compares_aggregated_reports_without_reshuffling_rows(spark):
    def build_report(num_rows: int) -> dict:
        return {
            "totals": summarize(
                spark.range(num_rows), ["id % 500 AS site"], amount="sum(id)"
            )
        }

    comparison_df = compare_versions(build_report(1000), build_report(1030), "name")
    plans = [plan(comparison_df)]
    # Expect one shuffle to aggregate each version and one to combine the three counts.
    assert (
        plans[0].count(") Exchange\n"),
        count_shuffles_with_column("amount", plans),
    ) == (3, 0)
    assert_rows_equal(comparison_df.collect(), [("totals", 500, 500, 30)])


def test_handles_different_schemas_and_added_or_dropped_reports(spark):
    pairs_df = create_literal_df(
        spark, [(1, None), (1, None)], "before int, `after tax` int"
    )
    swapped_df = create_literal_df(
        spark, [(None, 1), (1, None)], "before int, `after tax` int"
    )
    names_df = create_literal_df(spark, [("a",), (None,)], "name string")
    before = {"pairs": pairs_df, "dropped": names_df}
    after = {"pairs": swapped_df, "added": names_df}
    assert_rows_equal(
        compare_versions(before, after, "name").collect(),
        [("pairs", 2, 2, 1), ("dropped", 2, 0, 0), ("added", 0, 2, 2)],
    )
