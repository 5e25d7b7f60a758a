"""The search index follows the deliveries, however they are spread over runs and whatever fails."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys

import pytest

from curio.plans.consolidate import consolidate_uploaded
from curio.plans.history import record_states
from curio.schemas import KEY, SHEET_COLUMNS

DAYS = [f"2024-03-0{i}T01-00-00.000000" for i in (1, 2, 3)]
# Made-up sheets: keys that share a document name, later values, an 'NA', a row that continues none, nothing new.
SHEETS = {
    (DAYS[0], "a.csv"): ['"2001-1,x",,lamp,Lamp', "2001-2,,rug,", ",,,Rug", "2001-3,,,", "note,,rug,"],
    (DAYS[1], "a.csv"): [",,orphan,", "2001-3,,,NA", "2001-2,,rug,Rug", "2001-4,,,New"],
    (DAYS[2], "b.csv"): ['"2001-1\nx",,lamp,Lower key', "2001-2,,wool,", "2001-3,,,"],
    (DAYS[2], "c.csv"): ['"2001-1,x",,lamp,Held back', "2001-4,,,New"],
}


def land(folder, days) -> str:
    for (day, name), lines in SHEETS.items():
        if day in days:
            os.makedirs(folder / day, exist_ok=True)
            (folder / day / name).write_text("\n".join([",".join(SHEET_COLUMNS), *(line + "," * 46 for line in lines)]) + "\n")
    return str(folder)


def found_changes(changes) -> set[tuple]:
    found = set()
    for r in changes.collect():
        fields = {k.lower(): v for k, v in json.loads(r.body)["metadata"].items()}
        found.add((r.delivered_at.strftime("%Y-%m-%dT%H-%M-%S.%f"), r.doc_id, r.accession_no_csv, r.action, tuple(fields.get(c) for c in SHEET_COLUMNS)))
    return found


def index_in(folder) -> dict[str, str]:
    """Bodies by id after all documents that the sender wrote, in the order of their delivery."""
    sent = [json.loads(line) for name in os.listdir(folder) for line in (folder / name).read_text().splitlines()]
    return {d["doc_id"]: d["body"] for d in sorted(sent, key=lambda d: d["delivered_at"])}


def test_the_nightly_job_as_a_program(spark, tmp_path):
    land(tmp_path / "landing", DAYS[:1])
    (tmp_path / "my_index.py").write_text(
        f"import json, uuid\ndef deliver(documents):\n    open(f'{tmp_path}/sent-{{uuid.uuid4()}}', 'w').write(json.dumps([d['doc_id'] for d in documents]))\n"
    )
    command = [sys.executable, "-m", "curio", "sync-index", "--landing", str(tmp_path / "landing"), "--state", str(tmp_path / "state"), "--sender", "my_index:deliver"]
    settings = f"--master local[2] --conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"
    paths = os.pathsep.join([str(tmp_path), os.environ.get("PYTHONPATH", "")])
    subprocess.run(command, env=os.environ | {"PYSPARK_SUBMIT_ARGS": settings, "PYTHONPATH": paths}, capture_output=True, text=True, check=True)
    sent = [i for name in os.listdir(tmp_path) if name.startswith("sent-") for i in json.loads((tmp_path / name).read_text())]
    assert sorted(sent) == ["2001-1__x", "2001-2", "2001-3"]


def test_values_of_a_record_are_moved_twice(spark):
    arrived = spark.createDataFrame([], f"{KEY} string, c int, v string, valid_from timestamp_ntz")
    plan = record_states(arrived)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
