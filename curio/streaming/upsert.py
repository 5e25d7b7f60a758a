"""Keep the consolidated-records table current from a stream of landed sheet rows.

Landed files are read as a file stream; every micro-batch is applied to the
records table as one increment. The table records which sheet files it
holds, so a batch that runs again changes nothing, and a stream that starts
from a fresh checkpoint brings only the files that are missing. Each landed file must hold whole
sheet files so that the fill within a sheet file never spans two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curio.plans.incremental import RecordsTable


def start_records_upsert(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the streaming upsert of Parquet sheet rows landing in ``landing`` into the table."""
    table = RecordsTable(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch)

    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    writer = rows.writeStream.queryName("records_upsert").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
