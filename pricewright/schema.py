"""The record schema shared by CSV reading, line parsing and model fitting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pricewright.errors import InvalidInput


def require_features(features: Sequence[str]) -> None:
    """Raise ``InvalidInput`` if the feature list is empty."""
    if not features:
        raise InvalidInput("the feature list is empty")


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``InvalidInput`` if a batch or streaming DataFrame is missing any required column."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InvalidInput(f"the input lacks the columns {missing_columns}")


@dataclass(frozen=True)
class RecordSchema:
    """A record's typed fields in serialization order, and which of them are the model's features and label."""

    fields: StructType
    features: tuple[str, ...]
    label: str

    def __post_init__(self) -> None:
        require_features(self.features)
        numeric_names = {
            field.name
            for field in self.fields
            if isinstance(field.dataType, NumericType)
        }
        invalid_names = [name for name in self.numbers if name not in numeric_names]
        if invalid_names:
            raise InvalidInput(f"{invalid_names} are not number fields of the record")

    @property
    def names(self) -> list[str]:
        """All field names, in serialization order."""
        return self.fields.fieldNames()

    @property
    def typed_names(self) -> list[str]:
        """The names of the non-string fields."""
        return [
            field.name
            for field in self.fields
            if not isinstance(field.dataType, StringType)
        ]

    @property
    def numbers(self) -> tuple[str, ...]:
        """The feature names followed by the label name."""
        return (*self.features, self.label)

    @property
    def as_text(self) -> StructType:
        """The raw schema before casting, with every field as a nullable string."""
        return StructType([StructField(name, StringType()) for name in self.names])

    def is_integer(self, name: str) -> bool:
        """Return whether the field has an integral type."""
        return isinstance(self.fields[name].dataType, IntegralType)


# Laptop offer schema: seven fields in file order, with five features and price as the label.
LAPTOP = RecordSchema(
    fields=StructType(
        [
            StructField("brand", StringType()),
            StructField("processor_speed", DoubleType()),
            StructField("ram_size", IntegerType()),
            StructField("storage_capacity", IntegerType()),
            StructField("screen_size", DoubleType()),
            StructField("weight", DoubleType()),
            StructField("price", DoubleType()),
        ]
    ),
    features=(
        "processor_speed",
        "ram_size",
        "storage_capacity",
        "screen_size",
        "weight",
    ),
    label="price",
)
