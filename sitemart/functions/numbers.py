"""Rounding, totals and ratios.

The warehouse uses two numeric conventions. Row-level metrics are derived from source doubles and
round half to even. Loaded values are decimals, and reports on them round half away from zero.
"""


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark orders NaN above every number, so it could pass range checks."""
    return f"nanvl({value}, NULL)"


def round_half_even(value: str, places: int) -> str:
    """Round a double half to even by scaling it, applying ``rint`` and scaling back."""
    return f"(rint(({value}) * 1e{places}) / 1e{places})"


def to_decimal(value: str, precision: int, scale: int) -> str:
    """Convert a double to a decimal, rounding half away from zero; null on overflow.

    This matches Spark's cast, which formats each value as its shortest string representation and
    parses it. Except near a tie, scaling to the nearest integer gives the same digits at half the
    cost, so only near-ties and very large values fall back to the cast.
    """
    scaled = f"{value} * 1e{scale}"
    result_type = f"decimal({precision},{scale})"
    use_fast_path = f"abs({scaled}) < 1e13 AND abs({scaled} - rint({scaled})) < 0.49D"
    rounded = f"CAST(bigint(rint({scaled})) AS decimal(14,0)) * 1e-{scale}BD"
    return f"if({use_fast_path}, try_cast({rounded} AS {result_type}), try_cast({value} AS {result_type}))"


def total(amount: str) -> str:
    """Return the exact sum of scale-2 amounts as ``decimal(28,2)``; null if there are no values."""
    return f"CAST(sum({amount}) AS decimal(28,2))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double; null when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def rounded_ratio(
    numerator: str, denominator: str, result_type: str = "decimal(28,2)"
) -> str:
    """Return the exact quotient, rounded once to at most two decimals; null on division by zero.

    Decimal division already rounds, so double rounding could turn 0.0049999997 into 0.01.
    Subtracting the remainder first makes the quotient an exact multiple of 0.001.
    """
    adjusted_numerator = (
        f"({numerator}) - try_mod({numerator}, ({denominator}) * 0.001)"
    )
    return f"try_cast(try_divide({adjusted_numerator}, {denominator}) AS {result_type})"


def rounded_mean(amount: str, result_type: str) -> str:
    """Return the exact mean of scale-2 amounts, rounded once; null if there are no values."""
    return rounded_ratio(total(amount), f"count({amount})", result_type)
