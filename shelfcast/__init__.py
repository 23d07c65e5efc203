"""Demand forecasting for large panels of daily store and item sales, on PySpark."""

from shelfcast.errors import ChecksFailed, DataQualityError, NoTrainingData, SchemaError
from shelfcast.settings import (
    DEEP,
    LIGHT,
    PAST_ONLY,
    WEEKLY,
    BacktestSettings,
    BoosterSettings,
    FeatureSettings,
    IdLimits,
)

__all__ = [
    "DEEP",
    "LIGHT",
    "PAST_ONLY",
    "WEEKLY",
    "BacktestSettings",
    "BoosterSettings",
    "ChecksFailed",
    "DataQualityError",
    "FeatureSettings",
    "IdLimits",
    "NoTrainingData",
    "SchemaError",
]
