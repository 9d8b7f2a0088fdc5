"""Business metrics for schedule, cost, equipment and load health."""

from sitemart.functions.numbers import round_half_even, rounded_ratio

# Delay-risk tiers, most severe first. A project falls into a tier if its schedule variance (in
# percentage points) is <= the first threshold or its total delay hours are >= the second.
RISK_TIERS = (("High", -10, 500), ("Medium", -5, 250))
DEFAULT_RISK_TIER = "Low"


def schedule_variance(actual_pct: str, planned_pct: str) -> str:
    """Return percentage points ahead of plan, to two decimal places; negative means late."""
    return round_half_even(f"{actual_pct} - {planned_pct}", 2)


def completion_ratio(actual_pct: str) -> str:
    """Convert a completion percentage to a fraction, rounded to four decimal places."""
    return round_half_even(f"{actual_pct} / 100", 4)


def budget_variance(planned_cost: str, actual_cost: str) -> str:
    """Return planned minus actual cost; negative means overrun, and null if either cost is null."""
    return f"({planned_cost} - {actual_cost})"


def utilization_pct(operating_hours: str, available_hours: str) -> str:
    """Return the percentage of available hours operated, clamped to 0-100; 0 if none available."""
    clamped_pct = (
        f"least(greatest({operating_hours} / {available_hours} * 100, 0), 100)"
    )
    return f"CASE WHEN {available_hours} > 0 THEN {round_half_even(clamped_pct, 2)} ELSE 0 END"


def budget_consumed_pct(actual_cost: str, budget: str) -> str:
    """Return spend as a percentage of budget, to two decimals; null for a zero or null budget."""
    return rounded_ratio(f"{actual_cost} * 100", budget)


def cost_variance(planned_total: str, actual_total: str) -> str:
    """Return planned minus actual total, treating a single null as 0; null if both are null."""
    difference = (
        f"coalesce({planned_total} - {actual_total}, {planned_total}, -{actual_total})"
    )
    return f"CAST({difference} AS decimal(28,2))"


def risk_tier(variance_pct: str, delay_hours: str) -> str:
    """Return the most severe tier for which either threshold is met; nulls meet no threshold."""
    when_clauses = " ".join(
        f"WHEN {variance_pct} <= {max_variance} OR {delay_hours} >= {min_hours} THEN '{tier}'"
        for tier, max_variance, min_hours in RISK_TIERS
    )
    return f"CASE {when_clauses} ELSE '{DEFAULT_RISK_TIER}' END"


def reject_ratio(rejected_rows: str, input_rows: str) -> str:
    """Return rejected / input rows, rounded half to even to six decimals; 0 for an empty batch."""
    quotient = f"try_divide(CAST({rejected_rows} AS decimal(19,0)), {input_rows})"
    return (
        f"CASE WHEN {input_rows} = 0 AND {rejected_rows} IS NOT NULL THEN 0.0 "
        f"ELSE try_cast(bround({quotient}, 6) AS decimal(8,6)) END"
    )
