"""Keep a search index current: take in new sheet files and send only the documents that they changed.

Sheet files land in one folder per delivery, named by its landing time, such as
``2020-08-23T04-24-07.086464``. A delivery's folder must be complete when it
appears: write it elsewhere and rename it.

The state folder remembers, in one folder per run:

* ``runs/<id>/values``: when each value of a record first arrived;
* ``runs/<id>/changes``: the documents that each delivery changed;
* ``runs/<id>/deliveries``: the deliveries taken in. It is written last, and
  a run without it does not count: the next run takes its deliveries again;
* ``sent/<id>``: which documents were handed over, or why that failed;
* ``settled/<id>``: the last run of which nothing is left to send.

Since a record's states follow from the arrival times of its values, it makes no
difference how the deliveries are spread over runs. One run at a time may use a
state folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curio.plans.documents import document_json, index_id
from curio.plans.history import arrived_values, record_states
from curio.schemas import KEY, SHEET_COLUMNS
from curio.session import list_dir, path_exists
from curio.sources.sheets import read_sheet_records

#: Form of a delivery folder's name.
DELIVERY_NAME = "yyyy-MM-dd'T'HH-mm-ss.SSSSSS"
#: Documents handed to the sender at once.
BATCH_DOCUMENTS = 500

VALUES = f"doc_id string, {KEY} string, c int, v string, valid_from timestamp_ntz"
CHANGES = f"delivered_at timestamp_ntz, doc_id string, {KEY} string, action string, body string"
DELIVERIES = "delivery string, n_files int"
SENT = "delivered_at timestamp_ntz, doc_id string, error string"

#: Takes some documents, each with the fields of ``CHANGES``, and raises an error if it can't deliver them all.
Sender = Callable[[list[dict]], None]


class IndexSync:
    """A search index's source: sheet deliveries in ``landing``, and what was made of them in ``state``."""

    def __init__(self, spark: SparkSession, landing: str, state: str):
        self.spark, self.landing, self.state = spark, landing.rstrip("/"), state.rstrip("/")

    def _complete(self, kind: str, last: str = "") -> list[str]:
        """Names of the folders of a kind whose last part was written, oldest first."""
        names = list_dir(self.spark, f"{self.state}/{kind}")
        return [n for n in names if path_exists(self.spark, f"{self.state}/{kind}/{n}{last}/_SUCCESS")]

    def _visible(self, folder: str) -> list[str]:
        """Names in a folder that Spark reads."""
        return [n for n in list_dir(self.spark, folder) if n[0] not in "._"]

    def _runs(self) -> list[str]:
        return self._complete("runs", "/deliveries")

    def _read(self, part: str, schema: str, runs: list[str]) -> DataFrame:
        folders = [f"{self.state}/runs/{run}/{part}" for run in runs]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def changes(self) -> DataFrame:
        """Every document that a delivery added to the index or changed there."""
        return self._read("changes", CHANGES, self._runs())

    def _new_deliveries(self) -> dict[str, int]:
        """Deliveries to take in, with their numbers of files.

        A delivery that grew after it was taken in, or that is older than one
        taken in, would change documents already sent for later deliveries. That is an error.
        """
        taken = {r.delivery: r.n_files for r in self._read("deliveries", DELIVERIES, self._runs()).collect()}
        landed = {d: len(self._visible(f"{self.landing}/{d}")) for d in self._visible(self.landing)}
        for delivery, n_files in sorted(landed.items()):
            if n_files != taken.get(delivery, n_files):
                raise ValueError(f"delivery {delivery} has {n_files} files and had {taken[delivery]} when it was taken in; land the new ones as a new delivery")
            if delivery not in taken and taken and delivery < max(taken):
                raise ValueError(f"delivery {delivery} came after the later delivery {max(taken)} was taken in; land its files as a new delivery")
        return {d: n for d, n in landed.items() if d not in taken and n}

    def take_deliveries(self) -> None:
        """Work out which documents the new deliveries change."""
        new, runs = self._new_deliveries(), self._runs()
        if not new:
            return
        records = read_sheet_records(self.spark, [f"{self.landing}/{d}" for d in new])
        landed_at = F.to_timestamp_ntz(F.element_at(F.split("file_path", "/"), -2), F.lit(DELIVERY_NAME))
        # Files of different deliveries may have the same name, so a file goes by its path.
        rows = records.select(F.col("record_no").alias("row_idx"), F.col("file_path").alias("sheet_file"), landed_at.alias("loaded_at"), *SHEET_COLUMNS)

        folder = f"{self.state}/runs/{len(list_dir(self.spark, f'{self.state}/runs')):08d}-{uuid.uuid4().hex[:12]}"
        arrived_values(rows).withColumn("doc_id", index_id(KEY)).write.parquet(f"{folder}/values")
        fresh = self.spark.read.schema(VALUES).parquet(f"{folder}/values")
        arrived = fresh.drop("doc_id")
        if runs:
            # Records that share an index id compete for it, so all of them are looked at again.
            known = self._read("values", VALUES, runs).join(fresh.select("doc_id").distinct(), "doc_id", "left_semi")
            arrived = known.unionByName(fresh).groupBy(KEY, "c", "v").agg(F.min("valid_from").alias("valid_from"))
        held = index_states(record_states(arrived))
        first_new = F.to_timestamp_ntz(F.lit(min(new)), F.lit(DELIVERY_NAME))
        shown = {c: F.col(c) for c in ("delivered_at", "doc_id", "action")}
        changed = document_json(held.where(F.col("delivered_at") >= first_new), extra=shown)
        changed.select("delivered_at", "doc_id", F.col("id").alias(KEY), "action", F.col("document").alias("body")).write.parquet(f"{folder}/changes")
        self.spark.createDataFrame(list(new.items()), DELIVERIES).coalesce(1).write.parquet(f"{folder}/deliveries")

    def unsent(self) -> DataFrame:
        """The latest form of every document that the index still lacks."""
        settled = max(self._complete("settled"), default="")
        latest = Window.partitionBy("doc_id").orderBy(F.desc("delivered_at"))
        waiting = self._read("changes", CHANGES, [run for run in self._runs() if run > settled])
        waiting = waiting.withColumn("newer", F.row_number().over(latest) - 1).where("newer = 0").drop("newer")
        sent = [f"{self.state}/sent/{name}" for name in self._complete("sent") if name > settled]
        if not sent:
            return waiting
        done = self.spark.read.schema(SENT).parquet(*sent).where("error is null")
        return waiting.join(done, ["delivered_at", "doc_id"], "left_anti")

    def send(self, sender: Sender) -> int:
        """Hand the unsent documents to ``sender``, on the executors; returns how many failed.

        A task that runs again sends its documents again. The next run sends those that failed.
        """
        runs = self._runs()
        if not runs or runs[-1] in self._complete("settled"):
            return 0

        def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH_DOCUMENTS):
                    part, error = batch.slice(start, BATCH_DOCUMENTS), None
                    try:
                        sender(part.to_pylist())
                    except Exception as failure:  # kept with the documents, which the next run sends
                        error = repr(failure)
                    errors = pa.array([error] * part.num_rows, pa.string())
                    yield pa.record_batch([part["delivered_at"], part["doc_id"], errors], names=["delivered_at", "doc_id", "error"])

        folder = f"{self.state}/sent/{runs[-1]}-{uuid.uuid4().hex[:12]}"
        self.unsent().mapInArrow(hand_over, SENT).write.parquet(folder)
        failed = self.spark.read.schema(SENT).parquet(folder).where("error is not null").count()
        if not failed:
            self.spark.createDataFrame([(runs[-1],)], "run string").write.parquet(f"{self.state}/settled/{runs[-1]}")
        return failed


def index_states(states: DataFrame) -> DataFrame:
    """What the index holds under each id over time: delivered_at, doc_id, action and the record's 50 columns.

    Of the records that share an id, the one with the least accession number is held.
    """
    by_id = Window.partitionBy("doc_id").orderBy("valid_from")
    named = states.withColumn("doc_id", index_id(KEY))
    named = named.withColumn("holder", F.min(KEY).over(by_id)).withColumn("since", F.min("valid_from").over(by_id))
    action = F.when(F.col("valid_from") == F.col("since"), "insert").otherwise("update")
    return named.where(F.col(KEY) == F.col("holder")).select(F.col("valid_from").alias("delivered_at"), "doc_id", action.alias("action"), *SHEET_COLUMNS)


def sync_search_index(spark: SparkSession, landing: str, state: str, sender: Sender) -> int:
    """Take in new deliveries and send the documents that they changed; returns how many could not be sent."""
    sync = IndexSync(spark, landing, state)
    sync.take_deliveries()
    return sync.send(sender)
