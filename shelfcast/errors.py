"""Exceptions raised when a job's input is invalid."""

from pyspark.sql import DataFrame


class DataQualityError(ValueError):
    """The input violates an enforced data quality rule."""


class SchemaError(DataQualityError):
    """The input does not have the declared columns or types."""


class NoTrainingData(DataQualityError):
    """No rows remain to fit a model on."""


class ChecksFailed(DataQualityError):
    """A strict feature build found invalid rows. ``offenders`` holds the rows reported in the message."""

    def __init__(self, message: str, offenders: DataFrame) -> None:
        super().__init__(message)
        self.offenders = offenders
