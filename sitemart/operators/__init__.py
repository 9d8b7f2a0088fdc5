"""Generic DataFrame operators, independent of the construction domain.

All are designed for skewed data, where one key may account for a large share of the rows.
"""
