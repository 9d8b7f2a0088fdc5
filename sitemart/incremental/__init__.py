"""Update stored tables incrementally from newly received rows instead of running a full reload."""
