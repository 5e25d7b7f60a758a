"""Named jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
Parquet tables (``catalog_rows``, ``sheet_text``, ``type_lookup``,
``condition_readings``, ``text_lines``, ``cleaning_log``) and returns the job's result as a
lazy DataFrame. Jobs that write files put them in fresh folders under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from curio.functions.ids import key_uuid
from curio.functions.text import document_name, is_valid_key
from curio.operators import stats, words
from curio.plans import audit
from curio.plans import classify as classify_plan
from curio.plans import conditions
from curio.plans import consolidate as cons
from curio.plans import exports
from curio.plans import history
from curio.plans import incremental
from curio.plans import ingest as ingest_plan
from curio.plans import schedule as sched
from curio.plans.quarantine import invalid_key_records
from curio.session import materialize, new_work_dir
from curio.sinks.quarantine import write_quarantine
from curio.schemas import KEY, SHEET_COLUMNS
from curio.sources.tables import read_catalog_rows, read_lookup, read_table


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_catalog_rows(spark, base_dir)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return cons.consolidate(_rows(spark, base_dir))


# --- consolidation -----------------------------------------------------------


def consolidate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean record per valid accession number, keys filled within each sheet file."""
    return _records(spark, base_dir)


def consolidate_global_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate with one key fill across all rows in scan order, as one concatenated sheet."""
    return cons.consolidate(_rows(spark, base_dir), scope="global")


def consolidate_trimmed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate, merging keys that differ only in outer whitespace or control characters."""
    return cons.consolidate(_rows(spark, base_dir), trim_keys=True)


def forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's key, filled from the nearest key above it over the whole table."""
    rows = _rows(spark, base_dir).select("row_idx", KEY)
    return cons.fill_keys(rows, scope="global").select("row_idx", KEY)


def forward_fill_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's key, filled from the nearest key above it in the same sheet file."""
    rows = _rows(spark, base_dir).select("row_idx", "sheet_file", KEY)
    return cons.fill_keys(rows, scope="file").select("row_idx", "sheet_file", KEY)


def merge_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every filled key's merged record, before the 'NA' step and the key filter."""
    return cons.merge_records(_rows(spark, base_dir))


def merge_records_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged records whose values keep the order in which they first appear."""
    return cons.merge_records(_rows(spark, base_dir), order="first_seen")


def scrub_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sheet rows with every value cell cleaned."""
    return cons.scrub_rows(_rows(spark, base_dir))


def sentinel_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sheet rows with the 'NA' placeholder turned into null in the 50 sheet columns."""
    return cons.nulls_for_sentinel(_rows(spark, base_dir))


def fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sheet rows with null text cells replaced by ''."""
    return _rows(spark, base_dir).na.fill("", subset=SHEET_COLUMNS)


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before the first keyed row of their file, which belong to no record; kept in a quarantine table."""
    return write_quarantine(cons.orphan_rows(_rows(spark, base_dir)), new_work_dir(spark, "orphan_rows"))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of landed sheet rows."""
    return _rows(spark, base_dir).agg(F.count(F.lit(1)).alias("rows"))


def key_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw key cell, how many rows carry it, and whether it is valid."""
    return (
        _rows(spark, base_dir)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("key_rows"))
        .withColumn("valid", is_valid_key(KEY))
    )


def classifiable_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records that have a type text to classify."""
    return cons.classifiable(_records(spark, base_dir))


def latest_records(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k records with the greatest accession numbers (code-point order), newest first."""
    top = _records(spark, base_dir).select(KEY, "object_work_type", "title_text").orderBy(F.desc(KEY)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(KEY))).cast("int")
    return top.select(rank.alias("rank"), KEY, "object_work_type", "title_text")


def surrogate_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable UUID-form id for every valid record."""
    return _records(spark, base_dir).select(KEY, key_uuid(KEY).alias("id"))


def document_name_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search document file name of every valid record."""
    return _records(spark, base_dir).select(KEY, document_name(KEY).alias("file_name"))


def document_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document file names shared by two or more records, which would overwrite each other."""
    names = document_name_query(spark, base_dir)
    return (
        names.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list(KEY)).alias("keys"))
        .where(F.col("n_keys") >= 2)
    )


def type_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of classifiable records per exact type text."""
    return classifiable_records(spark, base_dir).groupBy("object_work_type").agg(F.count(F.lit(1)).alias("count"))


def top_types(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent type texts; ties by type text in code-point order."""
    order = [F.desc("count"), F.asc("object_work_type")]
    top = type_frequency(spark, base_dir).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "object_work_type", "count")


def approx_distinct_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct filled keys (HyperLogLog++, 1% relative standard error)."""
    rows = _rows(spark, base_dir).select("row_idx", "sheet_file", KEY)
    filled = cons.fill_keys(rows, scope="file")
    return filled.agg(F.approx_count_distinct(KEY, rsd=0.01).alias("approx_records"))


def approx_type_frequency(spark: SparkSession, base_dir: str, max_items: int = 100) -> DataFrame:
    """Frequent type texts and their estimated counts from a bounded-memory frequent-items sketch.

    Any text holding more than 1% of the records is among the top 100, and
    the sketch tracks 10,000 items, so each estimate's error is far below
    0.5% of the record count.
    """
    recs = classifiable_records(spark, base_dir)
    top = recs.agg(F.expr(f"approx_top_k(object_work_type, {int(max_items)}, 10000)").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("object_work_type"), F.col("t.count").cast("long").alias("approx_count")
    )


def invalid_key_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged records whose key is not an accession number, with the sheet rows they absorbed.

    The quarantine table keeps every merged column; the result lists its keys.
    """
    kept = write_quarantine(invalid_key_records(_rows(spark, base_dir)), new_work_dir(spark, "invalid_key_records"))
    return kept.select(KEY, "sheet_rows")


# --- labelling and scheduling ------------------------------------------------


def _label_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return sched.label_pairs(classifiable_records(spark, base_dir), read_lookup(spark, base_dir))


def substring_label_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every classifiable record paired with each lookup row whose term occurs in its type text."""
    return _label_pairs(spark, base_dir)


def unlabelled_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifiable records that no lookup term matches."""
    return sched.unlabelled(classifiable_records(spark, base_dir), read_lookup(spark, base_dir))


def conflicting_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose lookup matches give two or more different categories."""
    return sched.conflicting_labels(_label_pairs(spark, base_dir))


def lenient_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup's care intervals read as whole days, null where the text is not one."""
    return sched.lenient_day_counts(read_lookup(spark, base_dir))


def _rule_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _label_pairs(spark, base_dir)
    return pairs.select(KEY, F.col("artefact_type").alias("predicted_label"))


def policy_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct care policies whose category occurs in each record's rule label."""
    return sched.attach_policies(_rule_labelled(spark, base_dir), read_lookup(spark, base_dir), distinct=True)


def policy_join_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per matching lookup row for each rule-labelled pair, repeats kept."""
    return sched.attach_policies(_rule_labelled(spark, base_dir), read_lookup(spark, base_dir), distinct=False)


def cleaning_schedule(spark: SparkSession, base_dir: str, as_of=sched.DEFAULT_AS_OF) -> DataFrame:
    """Next regular and conservation cleaning dates of each rule-labelled record."""
    return sched.rule_schedule(_label_pairs(spark, base_dir), as_of)


def overdue_cleanings(spark: SparkSession, base_dir: str, as_of=sched.DEFAULT_AS_OF) -> DataFrame:
    """Records whose last recorded cleaning is longer ago than their lookup interval allows."""
    return sched.overdue_cleanings(_label_pairs(spark, base_dir), read_table(spark, base_dir, "cleaning_log"), as_of)


def cleaning_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records falling due per month for regular and for conservation cleaning, from the rule schedule."""
    return sched.cleaning_calendar(cleaning_schedule(spark, base_dir))


def lookup_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup rows that would mislead labelling or scheduling; the report is also written out."""
    report = sched.lookup_validation(read_lookup(spark, base_dir))
    return write_quarantine(report, new_work_dir(spark, "type_lookup_validation"))


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-label categories numbered by pair count, most frequent first."""
    return sched.label_frequencies(_label_pairs(spark, base_dir))


# --- text features and the classifier ----------------------------------------


def _fitted(spark: SparkSession, base_dir: str):
    recs = materialize(classifiable_records(spark, base_dir))
    pairs = materialize(sched.label_pairs(recs, read_lookup(spark, base_dir)))
    return recs, classify_plan.fit(recs, pairs)


def classify_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """A predicted category for every classifiable record, from the classifier trained on rule labels."""
    recs, fitted = _fitted(spark, base_dir)
    return classify_plan.predict(fitted.model, recs)


def classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classifier's accuracy on the held-out test pairs, beside the majority share."""
    recs, fitted = _fitted(spark, base_dir)
    return classify_plan.accuracy(fitted.pairs, classify_plan.predict(fitted.model, recs))


def save_classifier(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Fit the classifier, save it to ``folder`` and return the classifiable records."""
    recs, fitted = _fitted(spark, base_dir)
    fitted.model.write().save(folder)
    return recs


def model_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions from the classifier after saving it to a folder and loading it back."""
    from pyspark.ml import PipelineModel

    folder = new_work_dir(spark, "type_classifier")
    recs = save_classifier(spark, base_dir, folder)
    loaded = PipelineModel.load(folder)
    return classify_plan.predict(loaded, recs).select(KEY, "prediction_label")


def classify_and_schedule(spark: SparkSession, base_dir: str, as_of=sched.DEFAULT_AS_OF) -> DataFrame:
    """Predicted category and next cleaning dates of every classifiable record."""
    recs, fitted = _fitted(spark, base_dir)
    predictions = classify_plan.predict(fitted.model, recs)
    return sched.predicted_schedule(predictions, read_lookup(spark, base_dir), as_of)


# --- documents and exports ---------------------------------------------------


def catalog_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalogue CSV report to its own folder and return the rows written."""
    report = materialize(exports.catalog_report(_records(spark, base_dir)))
    exports.write_csv_report(report, new_work_dir(spark, "catalog_csv"))
    return report


def schedule_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaning schedule CSV report to its own folder and return the rows written."""
    report = materialize(exports.schedule_report(cleaning_schedule(spark, base_dir)))
    exports.write_csv_report(report, new_work_dir(spark, "schedule_csv"))
    return report


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job; returns rows written per output."""
    root = new_work_dir(spark, "ingest")
    return ingest_plan.run_ingest(
        spark, base_dir, f"{root}/documents", f"{root}/catalog_csv", f"{root}/schedule_csv"
    )


# --- statistics and words ----------------------------------------------------

READING_COLUMNS = 4


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of the four environment readings."""
    readings = stats.complete_vectors(read_table(spark, base_dir, "condition_readings"), "features", READING_COLUMNS)
    return stats.pearson_matrix(readings, "features", READING_COLUMNS)


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation matrix of the four environment readings."""
    readings = stats.complete_vectors(read_table(spark, base_dir, "condition_readings"), "features", READING_COLUMNS)
    return stats.spearman_matrix(readings, "features", READING_COLUMNS)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word per text stream."""
    return words.word_counts(read_table(spark, base_dir, "text_lines"), "value", ["stream"])


def batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of each stream's 5-second arrival batches, batch by batch."""
    lines = read_table(spark, base_dir, "text_lines")
    batched = lines.withColumn("batch_start", F.window("arrived_at", "5 seconds").start)
    return words.word_counts(batched, "value", ["stream", "batch_start"])


# --- incremental consolidation -------------------------------------------------


def incremental_consolidate(spark: SparkSession, base_dir: str, n_increments: int = 4) -> DataFrame:
    """Merge sheet files into a persistent records table in landing-order increments; return its records."""
    table = incremental.RecordsTable(spark, new_work_dir(spark, "records_table"))
    return incremental.consolidate_incrementally(_rows(spark, base_dir), table, n_increments)


def withdraw_sheet_file(spark: SparkSession, base_dir: str, sheet_file: str | None = None) -> DataFrame:
    """Take one sheet file, by default the last landed, back out of the records table; return the records that changed."""
    rows = _rows(spark, base_dir)
    table = incremental.RecordsTable(spark, new_work_dir(spark, "records_table"))
    incremental.consolidate_incrementally(rows, table)
    last = rows.agg(F.max(F.struct("loaded_at", "sheet_file"))["sheet_file"]).first()[0]
    return table.withdraw(sheet_file or last)


def object_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogued object, the range and mean of the environment it was kept in."""
    return conditions.object_conditions(_records(spark, base_dir), read_table(spark, base_dir, "condition_readings"))


def record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record as it stood after each delivery that changed it, with the period it was valid."""
    return history.record_history(_rows(spark, base_dir))


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accession numbers delivered in two or more sheet files, with files, landing times and title count."""
    return audit.redelivered_records(_rows(spark, base_dir))


def sheet_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed sheet file: rows, keyed, continuation and orphan rows, records and invalid keys."""
    return audit.sheet_file_summary(_rows(spark, base_dir))


def trace_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value in the catalogue with the sheet rows that brought it."""
    return audit.trace_values(_rows(spark, base_dir))
