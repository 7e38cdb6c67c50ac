"""Train price models on dirty delimited text and score tables and streams with Spark."""

from pricewright.errors import (
    InvalidInput,
    NotConverged,
    NotEnoughData,
    PricewrightError,
)
from pricewright.schema import LAPTOP, RecordSchema

__all__ = [
    "LAPTOP",
    "InvalidInput",
    "NotConverged",
    "NotEnoughData",
    "PricewrightError",
    "RecordSchema",
]
