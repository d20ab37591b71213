"""Hyperparameters of a gradient-boosted model."""

from collections.abc import Mapping
from dataclasses import dataclass, fields

# L2 regularisation on leaf values, equivalent to adding this many zero-residual rows to each leaf.
LEAF_PENALTY = 1.0
# Node IDs double with each level and must fit in 64 bits.
DEPTH_LIMIT = 61


@dataclass(frozen=True, order=True)
class Settings:
    """Training hyperparameters. Instances sort field by field, in declaration order."""

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_child_weight: int = 1
    gamma: float = 0.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0

    def __post_init__(self):
        checks = {
            "n_estimators must be at least 1": self.n_estimators >= 1,
            f"max_depth must lie between 1 and {DEPTH_LIMIT}": 1
            <= self.max_depth
            <= DEPTH_LIMIT,
            "learning_rate must be positive": self.learning_rate > 0,
            "min_child_weight must not be negative": self.min_child_weight >= 0,
            "gamma must not be negative": self.gamma >= 0,
            "subsample must be above 0 and at most 1": 0 < self.subsample <= 1,
            "colsample_bytree must be above 0 and at most 1": 0
            < self.colsample_bytree
            <= 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    @classmethod
    def from_values(cls, values: Mapping[str, float | None]) -> "Settings":
        """Build settings from a mapping, using defaults for missing keys and None values."""
        if unknown := sorted(set(values) - set(SETTING_NAMES)):
            raise ValueError(f"Unknown settings: {unknown}")
        return cls(
            **{name: value for name, value in values.items() if value is not None}
        )


SETTING_NAMES = [field.name for field in fields(Settings)]
SETTINGS_SCHEMA = ", ".join(
    f"{field.name} {'int' if field.type is int else 'double'}"
    for field in fields(Settings)
)
