"""Export and read listings as JSON Lines, using the field names that the site expects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftop.schema import EXTERNAL_NAMES
from rooftop.sources import datasets

_NUMBER_TYPES = {
    "price": "double",
    "bedrooms": "double",
    "bathrooms": "double",
    "area": "int",
}
RECORD_SCHEMA = ", ".join(
    f"`{key}` {_NUMBER_TYPES.get(name, 'string')}"
    for name, key in EXTERNAL_NAMES.items()
)


def export_records(listings: DataFrame, location: str) -> None:
    """Publish the eleven public fields of cleaned listings, replacing any previous export."""
    records = listings.select(
        *(col(name).alias(key) for name, key in EXTERNAL_NAMES.items())
    )
    datasets.publish(records, location, "json")


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read an export with its fixed schema and restore the internal column names."""
    return datasets.read_published(spark, location, "json", RECORD_SCHEMA).toDF(
        *EXTERNAL_NAMES
    )
