"""Exact window functions, joins and ranking that stay parallel under heavy key skew."""
