"""Word counts per micro-batch of independent text streams.

Each stream is its own streaming query, so the streams never mix and each
keeps its own checkpoint. Every micro-batch counts the words of its own
lines only (counts restart each batch) and writes them under its batch id
as a new published generation, so a batch that is run again after a
restart replaces its earlier output instead of adding to it. Summing all
batches of a stream gives the word counts of everything it received.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curio.operators.words import word_counts
from curio.session import list_dir
from curio.sinks import generations

DEFAULT_TRIGGER_SECONDS = 5


def _batch_root(out_root: str, stream: str, batch_id: int) -> str:
    return f"{out_root.rstrip('/')}/stream={stream}/batch_id={batch_id:012d}"


def start_stream_word_counts(
    streams: Mapping[str, DataFrame],
    out_root: str,
    checkpoint_root: str,
    text_col: str = "value",
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start one streaming query per named stream of lines.

    A stream is any streaming DataFrame with a text column, whatever its source:
    text files, a socket, a message topic or a filtered table. With
    ``available_now`` each query processes what has landed and stops; otherwise
    it runs a micro-batch every 5 seconds.
    """
    started = []
    for stream, lines in streams.items():

        def write_batch(batch: DataFrame, batch_id: int, stream: str = stream) -> None:
            root = _batch_root(out_root, stream, batch_id)
            gen, folder = generations.new_generation(root)
            counts = word_counts(batch, text_col).select(
                F.lit(stream).alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"), "word", "count"
            )
            counts.write.parquet(folder)
            generations.publish(batch.sparkSession, root, gen)

        writer = (
            lines.select(text_col)
            .writeStream.queryName(f"word_count_{stream}")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{stream}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{DEFAULT_TRIGGER_SECONDS} seconds"
        )
        started.append(writer.start())
    return started


def read_batch_counts(spark: SparkSession, out_root: str) -> DataFrame | None:
    """(stream, batch_id, word, count) of every published batch, or None before any batch."""
    folders = []
    for stream_dir in list_dir(spark, out_root):
        for batch_dir in list_dir(spark, f"{out_root.rstrip('/')}/{stream_dir}"):
            current = generations.current(spark, f"{out_root.rstrip('/')}/{stream_dir}/{batch_dir}")
            if current:
                folders.append(current)
    if not folders:
        return None
    return spark.read.parquet(*folders)


def total_counts(batch_counts: DataFrame) -> DataFrame:
    """Sum the per-batch counts: (stream, word, count)."""
    return batch_counts.groupBy("stream", "word").agg(F.sum("count").cast("long").alias("count"))
