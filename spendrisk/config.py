"""Configuration for the impulse rule, random forest, risk tiers and nudges."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from spendrisk.columns import AMOUNT, CARD, CATEGORY, GENDER, TIME, TXN_ID


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        if getattr(settings, name) < 1:
            raise ValueError(
                f"{name} must be at least 1, not {getattr(settings, name)}"
            )


def _dataclass_from_dict(cls: type, values: dict) -> Any:
    return cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


@dataclass(frozen=True)
class Rule:
    """Category sets, window frames and thresholds for the features and the impulse label.

    Column names are part of the stored schema and do not change with the frame sizes:
    ``rolling_mean_7`` is always the mean over ``short_frame_rows``.
    """

    # Discretionary and essential merchant categories. Unlisted categories are neither.
    impulse_categories: tuple[str, ...] = (
        "shopping_net",
        "shopping_pos",
        "entertainment",
        "misc_net",
        "misc_pos",
        "food_dining",
    )
    essential_categories: tuple[str, ...] = (
        "grocery_pos",
        "grocery_net",
        "gas_transport",
        "health_fitness",
        "home",
    )
    weekend_days: tuple[int, ...] = (5, 6)
    night_hours: tuple[int, ...] = (21, 22, 23)
    late_night_hours: tuple[int, ...] = (0, 1, 2)
    month_end_from_day: int = 25
    short_frame_rows: int = 7
    long_frame_rows: int = 30
    drift_frame_rows: int = 10
    velocity_seconds: int = 6 * 3600
    rapid_repeat_seconds: int = 300
    zscore_above: float = 1.5
    spike_factor: float = 1.5
    min_velocity: int = 3
    min_criteria: int = 3

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "short_frame_rows",
            "long_frame_rows",
            "drift_frame_rows",
            "velocity_seconds",
            "rapid_repeat_seconds",
            "min_velocity",
            "min_criteria",
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Rule:
        return _dataclass_from_dict(cls, json.loads(text))


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters and train/test split settings.

    The model is fitted on a seeded, stratified sample of at most ``max_training_rows`` training
    rows. The default already provides hundreds of rows per possible leaf at this tree depth.
    Labelling, the hold-out split and scoring always use the full dataset.

    MLlib draws bootstrap samples per partition, so ``partitions`` affects the model just as the
    seed does. The same settings and data produce the same model on any cluster.
    """

    trees: int = 150
    max_depth: int = 12
    min_leaf_rows: int = 20
    max_bins: int = 64
    max_training_rows: int = 1_000_000
    test_fraction: float = 0.2
    seed: int = 42
    partitions: int = 8

    def __post_init__(self) -> None:
        _require_positive(
            self, "trees", "max_depth", "min_leaf_rows", "max_bins", "partitions"
        )
        if self.max_training_rows < 2:
            raise ValueError(
                f"max_training_rows must be at least 2, not {self.max_training_rows}"
            )
        if not 0 <= self.test_fraction < 1:
            raise ValueError(
                f"test_fraction must be at least 0 and below 1, not {self.test_fraction}"
            )


@dataclass(frozen=True)
class Tiers:
    """Minimum mean risk scores for the HIGH and MEDIUM tiers. All other cards are LOW."""

    high: float = 60
    medium: float = 35

    def __post_init__(self) -> None:
        if self.medium > self.high:
            raise ValueError(
                f"MEDIUM starts at {self.medium}, above HIGH at {self.high}"
            )


TIER_NAMES = ("HIGH", "MEDIUM", "LOW")


@dataclass(frozen=True)
class Nudge:
    """Advice for a risk tier: a one-line watchlist summary and the messages shown to the cardholder."""

    short: str
    messages: tuple[str, ...]


DEFAULT_NUDGES: Mapping[str, Nudge] = {
    "HIGH": Nudge(
        "Take a day off from extras and choose a daily limit.",
        (
            "Leave anything you can live without until tomorrow.",
            "A daily limit on this card would stop a run of purchases early.",
            "Treats are costing more than they used to; take a look at the last few weeks.",
        ),
    ),
    "MEDIUM": Nudge(
        "Wait a day before buying, and shop from a list.",
        (
            "When something catches your eye, decide on it a day later.",
            "Set a fifth of your spending money aside before you start on it.",
            "One planned trip leaves less room for temptation than several small ones.",
        ),
    ),
    "LOW": Nudge(
        "All steady; put what is left to work.",
        (
            "Your purchases look planned and steady.",
            "A standing order could turn what is left each month into savings.",
            "Necessities and treats are in good proportion.",
        ),
    ),
}


@dataclass(frozen=True)
class SourceColumns:
    """Source column name for each transaction field. ``gender`` is optional."""

    txn_id: str = TXN_ID
    time: str = TIME
    card: str = CARD
    category: str = CATEGORY
    amount: str = AMOUNT
    gender: str | None = GENDER
    time_format: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a scoring or dashboard run."""

    rule: Rule = Rule()
    forest: Forest = Forest()
    tiers: Tiers = Tiers()
    nudges: Mapping[str, Nudge] = field(default_factory=lambda: dict(DEFAULT_NUDGES))

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse the ``rule``, ``forest``, ``tiers`` and ``nudges.<TIER>`` tables. Omitted settings use defaults."""
        tables = tomllib.loads(text)
        nudges = {
            tier: _dataclass_from_dict(Nudge, values)
            for tier, values in tables.pop("nudges", {}).items()
        }
        section_types = {"rule": Rule, "forest": Forest, "tiers": Tiers}
        if unknown := sorted(tables.keys() - section_types.keys()):
            raise ValueError(f"Unknown settings: {', '.join(unknown)}")
        sections = {
            name: _dataclass_from_dict(section_types[name], values)
            for name, values in tables.items()
        }
        return cls(**sections, nudges={**DEFAULT_NUDGES, **nudges})
