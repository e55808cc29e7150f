"""Generic DataFrame operators: ordering, quantiles, shares, scaling and statistics."""
