"""Logical plans that transform a raw batch into the star schema."""
