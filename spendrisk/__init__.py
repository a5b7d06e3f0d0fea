"""Impulse-spending analytics for card transactions, on Apache Spark."""

from spendrisk.config import Forest, Nudge, Rule, Settings, SourceColumns, Tiers

__all__ = ["Forest", "Nudge", "Rule", "Settings", "SourceColumns", "Tiers"]
