"""Recommend an artefact category for each text that arrives on a stream.

The stream only scores: the classifier was fitted and saved before. Each
text is scored by itself, so neither batch boundaries nor arrival order
matter, and no state builds up. The file sink's log and the checkpoint
together keep a restarted stream from losing or repeating a batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curio.plans.classify import TYPE_COL


def start_recommendations(
    spark: SparkSession,
    source: str,
    schema: StructType,
    model_folder: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start scoring the lines (line_id, value) of Parquet files landing in ``source``; empty values are skipped."""
    model = PipelineModel.load(model_folder)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    texts = lines.where("value <> ''").select("line_id", F.col("value").alias(TYPE_COL))
    scored = model.transform(texts).select(
        "line_id", F.col(TYPE_COL).alias("value"), F.col("prediction_label").alias("recommendation")
    )
    writer = scored.writeStream.queryName("recommendations").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(out)


def read_recommendations(spark: SparkSession, out: str) -> DataFrame:
    """(line_id, value, recommendation) of all lines scored so far; lines sent again count once."""
    return spark.read.parquet(out).dropDuplicates(["line_id"])
