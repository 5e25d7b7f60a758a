"""A persistent consolidated-records table, updated increment by increment.

Consolidation merges a key's values as sets: the distinct cleaned values
per column. Set union is idempotent, commutative and associative, so the
table keeps those sets, and applying sheet files in any grouping and order,
or applying one twice, ends in the same state as consolidating everything
at once. Each increment must hold whole sheet files, because the key fill
runs within a file.

Layout under the table folder, all written with Spark and never modified:

* ``files/<id>``: the value sets of an increment, merged within stretches of each sheet file;
* ``_commits/<id>``: the sheet files it holds, and the increments it replaces;
* ``snapshots/<id>`` and ``_snapshots/<id>``: compacted state and the
  increments it covers.

Every write takes a fresh id, and counts only once its entry is complete. A
run stopped before that leaves folders that nothing refers to; its files are
not recorded, so the next run applies them. Files are recognised by name and
landing time, whatever increment or stream brings them. A file is withdrawn by
an increment without it that replaces the one which brought it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curio.operators.merge import merge_value_sets, render_value_sets
from curio.plans import consolidate as cons
from curio.schemas import KEY, SHEET_COLUMNS, VALUE_COLUMNS
from curio.session import list_dir, materialize, path_exists

FILE = ["sheet_file", "loaded_at"]
#: A file's row count and a digest of its rows' positions tell whether it arrives whole again.
COMMIT_SCHEMA = "increment string, sheet_file string, loaded_at timestamp_ntz, n_rows long, positions long, replaces array<string>"
SNAPSHOT_SCHEMA = "increment string"
_SETS = ", ".join([f"{KEY} string", *(f"{c} array<string>" for c in VALUE_COLUMNS)])


class RecordsTable:
    """Consolidated records kept as mergeable value sets in a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commit log -----------------------------------------------------------

    def _complete(self, kind: str) -> list[str]:
        """Ids of the entries whose write finished, oldest first."""
        names = list_dir(self.spark, f"{self.root}/{kind}")
        return [n for n in names if path_exists(self.spark, f"{self.root}/{kind}/{n}/_SUCCESS")]

    def _log(self, names: list[str]) -> DataFrame:
        entries = [f"{self.root}/_commits/{n}" for n in names]
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(*entries) if entries else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _current(self) -> list[str]:
        """Ids of the increments that make up the table, oldest first."""
        names = self._complete("_commits")
        replaced = {r[0] for r in self._log(names).select(F.explode("replaces")).distinct().collect()}
        return [n for n in names if n not in replaced]

    def applied_files(self) -> DataFrame:
        """(sheet_file, loaded_at) of every file that the table holds."""
        return self._log(self._current()).where("sheet_file is not null").select(*FILE)

    def _new_id(self, kind: str) -> str:
        return f"{len(list_dir(self.spark, f'{self.root}/{kind}')):08d}-{uuid.uuid4().hex[:12]}"

    # -- writes ---------------------------------------------------------------

    def apply(self, rows: DataFrame) -> bool:
        """Merge those sheet rows (whole files) whose file the table lacks; False if it has them all.

        A file that the table has, but with other rows, did not arrive whole at
        least once. That is an error, and nothing is applied: withdraw the file
        and apply all of its rows together.
        """
        landed = F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at")
        files = rows.groupBy("sheet_file", landed).agg(F.count("*").alias("n_rows"), F.bit_xor(F.xxhash64(cons.ORDER_COL)).alias("positions"))
        known = self._log(self._current()).select(*FILE, F.struct("n_rows", "positions").alias("before"))
        files = materialize(files.join(known, FILE, "left"))
        parts = files.where("before <> struct(n_rows, positions)").orderBy(*FILE).first()
        if parts:
            raise ValueError(f"{parts.sheet_file} has {parts.n_rows} rows now and had {parts.before.n_rows} when it was applied; withdraw it and apply it whole")
        new = files.where("before is null").drop("before")
        if new.isEmpty():
            return False
        name = self._new_id("_commits")
        wanted = new.select("sheet_file", F.col("loaded_at").cast(rows.schema["loaded_at"].dataType).alias("loaded_at"))
        # Files are few beside their rows: sent to all tasks, they pick an increment's rows before any shuffle.
        chosen = rows.join(F.broadcast(wanted), FILE, "left_semi")
        self._write(name, cons.merge_records(chosen, as_sets=True, by_file=True), new, [])
        return True

    def _write(self, name: str, by_file: DataFrame, files: DataFrame, replaces: list[str]) -> None:
        """Write an increment from its files' value sets, and then its entry."""
        by_file.write.parquet(f"{self.root}/files/{name}")
        entry = files.select(F.lit(name).alias("increment"), *FILE, "n_rows", "positions", F.array(*map(F.lit, replaces)).cast("array<string>").alias("replaces"))
        entry.coalesce(1).write.parquet(f"{self.root}/_commits/{name}")

    def withdraw(self, sheet_file: str) -> DataFrame:
        """Take a sheet file out of the table, as if it had never landed.

        Returns the records that this changed: ``change`` ('changed', or 'removed'
        if no other file brings the record) and the 50 sheet columns as they now
        stand. A file that the table lacks changes nothing.
        """
        log = self._log(self._current())
        holding = [r[0] for r in log.where(F.col("sheet_file") == sheet_file).select("increment").distinct().collect()]
        if not holding:
            return self.records(self.spark.createDataFrame([], f"{KEY} string")).select(F.lit("changed").alias("change"), "*")
        by_file = self.spark.read.parquet(*(f"{self.root}/files/{n}" for n in holding))
        keys = materialize(by_file.where(F.col("sheet_file") == sheet_file).select(KEY).distinct())
        before = materialize(self.records(keys))
        # A last row without a file keeps the entry when no other file is left.
        nothing = self.spark.createDataFrame([(None,) * 6], COMMIT_SCHEMA)
        rest = log.where(F.col("increment").isin(holding) & (F.col("sheet_file") != sheet_file)).union(nothing)
        self._write(self._new_id("_commits"), by_file.where(F.col("sheet_file") != sheet_file), rest, holding)
        now = self.records(keys).select(F.col(KEY).alias("_key"), F.struct(*SHEET_COLUMNS).alias("now"))
        compared = before.select(KEY, F.struct(*SHEET_COLUMNS).alias("old")).join(now, F.col(KEY) == F.col("_key"), "left")
        differing = compared.where(~F.col("old").eqNullSafe(F.col("now")))
        change = F.when(F.col("now").isNull(), "removed").otherwise("changed").alias("change")
        return materialize(differing.select(change, KEY, *(F.col("now")[c].alias(c) for c in VALUE_COLUMNS)))

    def compact(self) -> str:
        """Write the current state as a snapshot covering every committed increment."""
        covered = [(n,) for n in self._current()]
        name = self._new_id("_snapshots")
        folder = f"{self.root}/snapshots/{name}"
        self.state().write.parquet(folder)
        self.spark.createDataFrame(covered, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{self.root}/_snapshots/{name}")
        return folder

    # -- reads ----------------------------------------------------------------

    def _folders(self) -> list[str]:
        """The folders whose value sets make up the table: the last snapshot that still holds, and later increments."""
        current = self._current()
        for name in reversed(self._complete("_snapshots")):
            entry = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.root}/_snapshots/{name}")
            covered = {r["increment"] for r in entry.collect()}
            if covered <= set(current):
                return [f"{self.root}/snapshots/{name}", *(f"{self.root}/files/{n}" for n in current if n not in covered)]
        return [f"{self.root}/files/{n}" for n in current]

    def state(self, keys: DataFrame | None = None) -> DataFrame:
        """Per key, the merged value sets of every committed increment; ``keys`` limits them to its records."""
        folders = self._folders()
        sets = self.spark.read.schema(_SETS).parquet(*folders) if folders else self.spark.createDataFrame([], _SETS)
        if keys is not None:
            sets = sets.join(keys, KEY, "left_semi")
        return merge_value_sets(sets, KEY, VALUE_COLUMNS)

    def records(self, keys: DataFrame | None = None) -> DataFrame:
        """The consolidated records: valid keys, joined values, 'NA' as null."""
        merged = render_value_sets(self.state(keys), KEY, VALUE_COLUMNS).select(*SHEET_COLUMNS)
        return cons.finalize_records(merged)


def file_increments(rows: DataFrame, n_increments: int) -> DataFrame:
    """(sheet_file, increment): files grouped into about ``n_increments`` increments in landing order.

    Files landing at the same time share an increment.
    """
    files = rows.select("sheet_file", "loaded_at").distinct()
    # One row per landing time: metadata, far smaller than the rows.
    landings = files.select("loaded_at").distinct()
    order = F.row_number().over(Window.orderBy("loaded_at")) - 1
    total = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = landings.select("loaded_at", F.floor(order * n_increments / total).cast("int").alias("increment"))
    return files.join(ranked, on="loaded_at").select("sheet_file", "increment")


def consolidate_incrementally(rows: DataFrame, table: RecordsTable, n_increments: int = 4) -> DataFrame:
    """Apply ``rows`` to ``table`` in increments of whole files in landing order; return its records."""
    plan = materialize(file_increments(rows, n_increments))
    for i in range(n_increments):
        chosen = plan.where(F.col("increment") == i).select("sheet_file")
        table.apply(rows.join(F.broadcast(chosen), on="sheet_file", how="left_semi"))
    return table.records()
