"""Environment exposure of catalogued objects from their sensor readings.

Readings arrive re-sent and out of order; a re-sent reading repeats its
whole row, so one row per reading id is kept. Readings with a complete
four-value vector ([temperature, relative humidity, UV, lux]) are then
summarised per object and joined to the consolidated records, so curators
see the conditions each catalogued object has been kept in. Readings on
objects missing from the catalogue, or without an object, drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.operators.stats import complete_vectors
from curio.schemas import KEY

READING_SIZE = 4


def object_conditions(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Per catalogued object: reading count, temperature and humidity range and mean, peak lux, last reading."""
    distinct = readings.dropDuplicates(["reading_id"])
    usable = complete_vectors(distinct, "features", READING_SIZE).where(F.col("accession_no").isNotNull())
    f = F.col("features")
    per_object = usable.groupBy(F.col("accession_no").alias(KEY)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(f[0]).alias("min_temperature"),
        F.avg(f[0]).alias("avg_temperature"),
        F.max(f[0]).alias("max_temperature"),
        F.min(f[1]).alias("min_humidity"),
        F.avg(f[1]).alias("avg_humidity"),
        F.max(f[1]).alias("max_humidity"),
        F.max(f[3]).alias("max_lux"),
        F.max("taken_at").alias("last_taken_at"),
    )
    return records.select(KEY).join(per_object, on=KEY)
