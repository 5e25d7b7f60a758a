"""CSV with inferred types: quoted cells survive, text nulls are filled, and the written file holds the values."""

from __future__ import annotations

from curio.sources.inferred import fill_text_nulls, read_inferred_csv, write_plain_csv


def test_infer_fill_and_write(spark, tmp_path):
    # A small file made up for the test.
    (tmp_path / "in.csv").write_text('id,place,lux\n1,"Store, ""A""",2.5\n2,,\n3,"two\nlines",4\n')
    filled = fill_text_nulls(read_inferred_csv(spark, str(tmp_path / "in.csv")))
    assert filled.dtypes == [("id", "int"), ("place", "string"), ("lux", "double")]
    rows = [(1, 'Store, "A"', 2.5), (2, "", None), (3, "two\nlines", 4.0)]
    assert sorted(map(tuple, filled.collect())) == rows
    write_plain_csv(filled, str(tmp_path / "out"))
    # An empty text is written as two quotes, a missing number as nothing.
    written = "".join(part.read_text() for part in sorted((tmp_path / "out").glob("part-*")))
    assert written == '1,"Store, \\"A\\"",2.5\n2,"",\n3,"two\nlines",4.0\n'
