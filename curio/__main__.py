"""The catalogue jobs as programs, for ``spark-submit`` or ``python -m curio``.

``ingest`` runs the whole job on a folder of sheet CSV files and a lookup CSV
file. ``sync-index`` takes in newly landed sheet files and sends the search index
the documents that changed. ``count-words`` counts the words of text files as they
arrive in folders.
The session's settings come from the submission.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curio.plans.index_sync import sync_search_index
from curio.plans.ingest import IngestOutputs, ingest_sheet_files
from curio.streaming.word_count import start_stream_word_counts


def parser() -> argparse.ArgumentParser:
    """The programs' arguments."""
    top = argparse.ArgumentParser(prog="curio")
    jobs = top.add_subparsers(dest="job", required=True)
    ingest = jobs.add_parser("ingest", help="consolidate, classify, schedule and export a catalogue")
    ingest.add_argument("--sheets", required=True, help="folder of sheet CSV files")
    ingest.add_argument("--lookup", required=True, help="object-type lookup CSV file")
    ingest.add_argument("--documents", required=True, help="folder for the search documents")
    ingest.add_argument("--catalog", required=True, help="folder for the catalogue report")
    ingest.add_argument("--schedule", required=True, help="folder for the cleaning schedule report")
    index = jobs.add_parser("sync-index", help="send the search index the documents that new sheet files changed")
    index.add_argument("--landing", required=True, help="folder with one folder of sheet CSV files per delivery")
    index.add_argument("--state", required=True, help="folder that keeps the catalogue between runs")
    index.add_argument("--sender", required=True, metavar="MODULE:FUNCTION", help="function that takes a list of documents and delivers them")
    words = jobs.add_parser("count-words", help="count the words of arriving text files")
    words.add_argument("streams", nargs="+", metavar="NAME=FOLDER", help="a stream's name and the folder its files arrive in")
    words.add_argument("--out", required=True, help="folder for the counts")
    words.add_argument("--checkpoint", required=True, help="folder for the streams' progress")
    words.add_argument("--once", action="store_true", help="stop when all files present are counted")
    return top


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = parser().parse_args(arguments)
    spark = SparkSession.builder.appName(f"curio {args.job}").getOrCreate()
    if args.job == "ingest":
        outputs = IngestOutputs(args.documents, args.catalog, args.schedule)
        records = ingest_sheet_files(spark, args.sheets, args.lookup, outputs)
        print(f"{records.count()} records written")
        return
    if args.job == "sync-index":
        module, name = args.sender.split(":")
        failed = sync_search_index(spark, args.landing, args.state, getattr(importlib.import_module(module), name))
        if failed:
            raise SystemExit(f"{failed} documents could not be sent; the next run sends them")
        return
    folders = dict(stream.split("=", 1) for stream in args.streams)
    lines = {name: spark.readStream.text(folder) for name, folder in folders.items()}
    for query in start_stream_word_counts(lines, args.out, args.checkpoint, available_now=args.once):
        query.awaitTermination()


if __name__ == "__main__":
    main()
