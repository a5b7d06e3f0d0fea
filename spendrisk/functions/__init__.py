"""Scalar column expressions for wall-clock time, exact sums, rounding and risk labels."""
