"""Settings for feature engineering, backtests and gradient-boosted models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Calendar features, in the column order used by feature tables and models.
CALENDAR_COLUMNS = (
    "dow",
    "is_weekend",
    "weekofyear",
    "month",
    "quarter",
    "dom",
    "is_month_start",
    "is_month_end",
    "week_sin",
    "week_cos",
    "doy",
    "doy_sin",
    "doy_cos",
)

# Lag offsets, in rows, for the naive baseline forecasts.
NAIVE_LAGS = (1, 7, 28)


@dataclass(frozen=True)
class IdLimits:
    """Maximum store and item ids accepted by range checks, unbounded by default. The minimum is always 1."""

    max_store: int = 2**63 - 1
    max_item: int = 2**63 - 1


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for feature engineering and the train/test split.

    Attributes:
        cutoff: First day of the test period.
        horizon: Maximum test rows per series; ``None`` or a value below 1 means no limit.
        lags: Offsets, in rows, of the lag features.
        rolling_means: Window lengths, in rows, of the rolling means.
        rolling_stds: Window lengths, in rows, of the rolling standard deviations.
        use_calendar: Whether to derive the calendar features.
        use_holidays: Whether to derive the holiday features.
        include_current: Whether rolling windows include the current row, which causes target leakage.
        next_holiday: Whether to count days to the next holiday rather than to the first one in the data.
        fill_gaps: Whether to fill missing dates with zero sales first, so that there is one row per day.
        frequency_days: Days per row. Above 1, the panel is resampled before building features; weeks end on Sunday.
    """

    cutoff: date = date(2017, 1, 1)
    horizon: int | None = 28
    lags: tuple[int, ...] = (1, 7, 14, 28)
    rolling_means: tuple[int, ...] = (7, 14, 28, 60, 180)
    rolling_stds: tuple[int, ...] = (7, 28)
    use_calendar: bool = True
    use_holidays: bool = True
    include_current: bool = True
    next_holiday: bool = False
    fill_gaps: bool = False
    frequency_days: int = 1

    def __post_init__(self) -> None:
        if self.frequency_days < 1:
            raise ValueError(
                f"frequency_days must be at least 1, got {self.frequency_days}"
            )
        for name, min_size in (("lags", 1), ("rolling_means", 1), ("rolling_stds", 2)):
            windows = getattr(self, name)
            if len(set(windows)) != len(windows) or any(
                window < min_size for window in windows
            ):
                raise ValueError(
                    f"{name} must be distinct and at least {min_size}, got {windows}"
                )

    @property
    def warmup_rows(self) -> int:
        """Number of preceding rows in a series required to compute all features."""
        current_row_offset = int(self.include_current)
        return max(
            [
                0,
                *self.lags,
                *(
                    n - current_row_offset
                    for n in (*self.rolling_means, *self.rolling_stds)
                ),
            ]
        )

    @property
    def frequency(self) -> str:
        """Frequency string used in manifests: ``D``, ``W``, or a number of days such as ``14D``."""
        return {1: "D", 7: "W"}.get(self.frequency_days, f"{self.frequency_days}D")

    @property
    def test_rows(self) -> int | None:
        """Maximum number of test rows per series, or ``None`` for no limit."""
        return self.horizon if self.horizon and self.horizon > 0 else None

    @property
    def lag_columns(self) -> list[str]:
        """Names of the lag features."""
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def rolling_columns(self) -> list[str]:
        """Names of the rolling mean features, followed by the rolling standard deviation features."""
        prefix = "roll" if self.include_current else "past"
        mean_columns = [f"{prefix}_mean_{n}" for n in self.rolling_means]
        return mean_columns + [f"{prefix}_std_{n}" for n in self.rolling_stds]

    @property
    def history_columns(self) -> list[str]:
        """Names of all features derived from a series' sales history."""
        return self.lag_columns + self.rolling_columns

    @property
    def date_columns(self) -> list[str]:
        """Names of the enabled calendar and holiday features."""
        calendar_columns = list(CALENDAR_COLUMNS) if self.use_calendar else []
        distance_column = (
            "days_to_next_holiday" if self.next_holiday else "days_to_holiday"
        )
        return calendar_columns + (
            ["is_holiday", distance_column] if self.use_holidays else []
        )

    @property
    def feature_columns(self) -> list[str]:
        """Names of all numeric features, in table order. The store and item indicators follow them."""
        return self.date_columns + self.history_columns


@dataclass(frozen=True)
class BacktestSettings:
    """Fold settings for a rolling-origin backtest.

    Attributes:
        cutoffs: First test day of each fold; by default the quarter starts of 2015 and 2016.
        horizon: Length of each test window, in days.
        parallelism: Maximum number of folds to run concurrently. Large folds run sequentially.
    """

    cutoffs: tuple[date, ...] = tuple(
        date(year, month, 1) for year in (2015, 2016) for month in (1, 4, 7, 10)
    )
    horizon: int = 28
    parallelism: int = 8

    def __post_init__(self) -> None:
        if not self.cutoffs or len(set(self.cutoffs)) != len(self.cutoffs):
            raise ValueError(
                f"cutoffs must be one or more distinct days, got {self.cutoffs}"
            )
        if self.horizon < 1 or self.parallelism < 1:
            raise ValueError("horizon and parallelism must be at least 1")


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters for a gradient-boosted tree model with squared loss.

    Attributes:
        name: Model name used in reports.
        n_trees: Number of trees.
        max_depth: Maximum depth of each tree.
        learning_rate: Shrinkage factor applied to each additional tree.
        min_rows_per_leaf: Minimum number of training rows per leaf.
        max_bins: Number of bins used to discretize each feature when finding splits.
        log_target: Whether to train on ln(1 + sales) rather than raw sales.
        from_mean: Whether to boost from the first rolling mean and express other sales features as ratios to it.
        seed: Random seed for the sample used to compute bin boundaries.
    """

    name: str = "light"
    n_trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.1
    min_rows_per_leaf: int = 30
    max_bins: int = 128
    log_target: bool = True
    from_mean: bool = True
    seed: int = 42


DEFAULT_ID_LIMITS = IdLimits()
DEFAULT_FEATURE_SETTINGS = FeatureSettings()
PAST_ONLY = FeatureSettings(include_current=False, next_holiday=True, fill_gaps=True)
WEEKLY = FeatureSettings(
    horizon=4,
    lags=(1, 2, 4),
    rolling_means=(4, 26),
    rolling_stds=(4,),
    use_calendar=False,
    use_holidays=False,
    frequency_days=7,
)
DEFAULT_BACKTEST_SETTINGS = BacktestSettings()
LIGHT = BoosterSettings()
DEEP = BoosterSettings(
    name="deep",
    n_trees=2000,
    max_depth=8,
    learning_rate=0.05,
    min_rows_per_leaf=1,
    max_bins=64,
)
