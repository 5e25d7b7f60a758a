"""CSV reports round-trip through their own folders; generations replace earlier output."""

from __future__ import annotations

import datetime as dt
import os

from curio.plans import exports
from curio.session import new_work_dir

# Made-up report rows with commas, quotes, padded text, an empty value and line breaks.
ROWS = [
    ("2014-00001", "film, negatives", 'Says "hi", ok'),
    ("2014-00002 ", " padded ", "line\nbreak"),
    ("2014-00003", "", None),
    ("2014-00004", "crlf", "end\r\n"),
]


def test_schedule_report_dates_and_ids(spark):
    rows = [("2014-00001", "coin", "numismatics", dt.date(2021, 5, 26), dt.date(2023, 11, 27)),
            ("2014-00001", "coin", "numismatics", None, dt.date(2023, 11, 27))]
    sched = spark.createDataFrame(
        rows, "accession_no_csv string, object_work_type string, artefact_type string, next_reg_cleaning_on date, next_conservation_cleaning_on date"
    )
    report = exports.schedule_report(sched)
    folder = exports.write_csv_report(report, new_work_dir(spark, "schedule-test"))
    back = exports.read_csv_report(spark, folder, exports.SCHEDULE_REPORT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)
    assert len({r.id for r in report.collect()}) == 2
