"""Shared constants and the frozen parameter object of the forecasting job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw strings that count as missing values, as a pandas CSV reader treats them
# (its default NA list): the empty string and the usual spellings of "not available".
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Canonical column names of a raw incident record.
DATE_COL = "g_date"
LOCATION_COL = "location_name"
INJURY_COL = "injury_type_name"
DAMAGE_COL = "vehicle_damage_name"
COLLISION_COL = "vehicle_collision_type_name"
EVENT_COLUMNS: tuple[str, ...] = (DATE_COL, LOCATION_COL, INJURY_COL, DAMAGE_COL, COLLISION_COL)
REQUIRED_COLUMNS: tuple[str, ...] = (DATE_COL, LOCATION_COL)
CATEGORY_COLUMNS: tuple[str, ...] = (INJURY_COL, DAMAGE_COL, COLLISION_COL)

# Fill value of a missing category, and the category values that mean "no".
UNKNOWN = "Unknown"
NO_INJURY_VALUES: tuple[str, ...] = ("Unknown",)
NO_DAMAGE_VALUES: tuple[str, ...] = ("Unknown", "No")
COLLISION_PHRASE = "Contact with moving vehicle"

# Default model feature list used when no selection has been made (22 names).
DEFAULT_FEATURES: tuple[str, ...] = (
    "incident_count_lag1",
    "incident_count_lag2",
    "injury_count_lag1",
    "damage_count_lag1",
    "lag1_log",
    "lag1_sqrt",
    "incident_trend",
    "trend_acceleration",
    "yoy_pct_change",
    "weighted_trend",
    "trend_magnitude",
    "trend_x_lag1",
    "lag1_x_mean",
    "lag1_to_mean_ratio",
    "lag1_to_max_ratio",
    "hist_mean_incidents",
    "hist_std_incidents",
    "hist_max_incidents",
    "hist_min_incidents",
    "incident_rolling_avg_2y",
    "incident_rolling_avg_3y",
    "cv",
)

# Forecast-volume tiers: (order, label, lower bound inclusive, upper bound exclusive).
FORECAST_TIERS: tuple[tuple[int, str, int | None, int | None], ...] = (
    (1, "200+ incidents", 200, None),
    (2, "100-199 incidents", 100, 200),
    (3, "50-99 incidents", 50, 100),
    (4, "20-49 incidents", 20, 50),
    (5, "<20 incidents", None, 20),
)


@dataclass(frozen=True)
class Params:
    """Tunable settings of the forecasting job (model sizes, lag depth, names and tokens)."""

    max_lag: int = 3
    n_features: int = 20
    log_target: bool = True
    # Gradient boosting (squared loss).
    gbt_rounds: int = 150
    gbt_depth: int = 3
    gbt_learning_rate: float = 0.03
    gbt_subsample: float = 0.8
    gbt_min_leaf: int = 4
    seed: int = 42
    # Selection forests.
    forest_trees: int = 200
    forest_depth: int = 10
    max_bins: int = 32
    # Least number of partitions of the training rows: every tree level is one pass over them.
    # Large panels get more, so that each task's share stays bounded.
    training_partitions: int = 4
    # Names and tokens.
    na_tokens: tuple[str, ...] = NA_TOKENS
    no_injury_values: tuple[str, ...] = NO_INJURY_VALUES
    no_damage_values: tuple[str, ...] = NO_DAMAGE_VALUES
    collision_phrase: str = COLLISION_PHRASE
    default_features: tuple[str, ...] = field(default=DEFAULT_FEATURES)

    def __post_init__(self) -> None:
        if self.max_lag < 2:
            raise ValueError(f"max_lag must be at least 2, got {self.max_lag}")
        if self.n_features < 1:
            raise ValueError("n_features must be positive")
