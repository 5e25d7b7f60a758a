"""The corpus pipeline from raw documents to encoded texts, on made-up documents and on none."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], row[0] % 2) for row in rows[::3]]
    spark.createDataFrame(labels, "doc_id long, quality long").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_every_stage_takes_effect(spark, tmp_path):
    pick = random.Random(4)

    def prose(n: int) -> str:
        return " ".join(f"word{pick.randrange(10**6)}" for _ in range(n))

    # Made up for the test, the password too: prose, a copy, a menu, a short text and odd values.
    copied = prose(80)
    texts = [copied, copied, f"{prose(70)}\npassword = hunter22222", f"Home\nNews\nAbout\n{prose(90)}", "short", None, *(prose(60) for _ in range(30))]
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    result = run(spark, tmp_path, rows).collect()
    found = {r.doc_id: r for r in result}
    assert not {1, 4, 5} & set(found) and len(found) > 15
    assert all("hunter" not in r.text and "News" not in r.text for r in result)
    assert all(r.ids and r.n_chars == len(r.text) for r in result)
    assert {i: r.text for i, r in found.items() if i > 5} == {i: texts[i] for i in found if i > 5}


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []
