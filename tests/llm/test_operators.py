"""The corpus operators against plain-Python versions, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curio.llm import fingerprints, license_scan, mixing, ngram_join, passages, perfect_hash, piece_encoding, quality, secret_scan, token_counts

MIX = ((5.0, 2.0, 1.0), 1.5, 2.0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_phrases_fail_only_short_lines_and_lines_made_of_them(spark):
    article = " ".join(f"word{i}" for i in range(300)) + " readers log in to comment " + " ".join(f"more{i}" for i in range(200))
    unspaced = "".join(chr(0x4E00 + i) for i in range(300)) + " log in " + "".join(chr(0x5E00 + i) for i in range(300))
    furniture = "Click here to log in\n" + "Privacy Policy, Terms of Service, Cookie Policy, All Rights Reserved, Sign In, Log In, Sign Up"
    docs = spark.createDataFrame([(1, article), (2, f"{article}\n{furniture}"), (3, f"{article}\n{unspaced}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.keep_good(docs).collect()} == {1: article, 2: article, 3: f"{article}\n{unspaced}"}


def test_menus_of_one_entry_a_line_go_and_headings_and_verse_stay(spark):
    prose = " ".join(f"word{i}" for i in range(100)) + "."
    more = " ".join(f"more{i}" for i in range(100)) + "."
    heading = f"Part One\n\nThe Storm\n\n{prose}"
    verse = f"{prose}\nThe sea is wide and cold\nThe night is long\nand no one\ncalls\nMy boat is small and old"
    items = f"{prose}\n2 eggs\n1 onion\n- Salt\n- Pepper\nimport os\nimport sys\nimport re"
    menus = f"Home\nNews\nAbout Us\n{prose}\n\nHome \r\n\nWorld News\n\nSign-Up & Help\n\n首页\n{more}"
    docs = spark.createDataFrame(list(enumerate([heading, verse, items, menus])), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert kept == {0: heading, 1: verse, 2: items, 3: f"{prose}\n\n\n\n\n{more}"}


def test_structured_lines_stay(spark):
    prose = " ".join(f"word{i}" for i in range(100)) + "."
    code = "int main(void)\n{\n    if (a && b || !c) {\n        x[i] = **p;\n    }\n    return a == b;\n}\nfor (i = 0; i < n; i++) { sum += i; }\n#include <stdio.h>"
    markdown = "# Setup\n\n## The *first* step\n\n* milk\n* eggs\n- [x] done\n**Bold** and __strong__ words\n| a | b |\nTitle\n====="
    prices = "Price: $5\n50% off!\nR&D\nWow!!\n100% & more"
    ingredients = "Flour\nSugar\nButter\nEggs"
    texts = [f"{prose}\n{part}" for part in (code, markdown, prices, ingredients)]
    noise = f"{prose}\nsome!! noisy.!! words!! here!!\nMore### of### these### words###"
    kept = {r.doc_id: r.text for r in quality.keep_good(spark.createDataFrame([*enumerate(texts), (9, noise)], "doc_id long, text string")).collect()}
    assert kept == dict(enumerate(texts)) | {9: prose}


ASSIGNMENT = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def fixed_forms(text: str) -> str:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def entropy_spans(text: str) -> list[tuple[int, int]]:
    """Long strings with a random-looking window that no fixed form covers, by counting every window anew."""
    covered = [tuple(map(int, s.split(":")[1:])) for s in fixed_forms(text).split(",") if s]
    found = []
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text):
        value = m[0]
        windows = (Counter(value[i : i + 20]).values() for i in range(len(value) - 19))
        entropy = max(-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows)
        plain = value.rstrip("=")
        limit = 3.0 if re.fullmatch("[0-9a-fA-F]+", value) else 3.3 if re.fullmatch("[A-Z0-9]+|[a-z0-9]+", plain) else 3.6 if plain.isalnum() else 3.8
        if entropy >= limit - 1e-9 and not value.isdigit() and not any(a < m.end() and m.start() < b for a, b in covered):
            found.append((m.start(), m.end()))
    return found


def test_secrets_of_long_texts_match_plain_python_in_any_blocks(spark, monkeypatch):
    pick = random.Random(8)
    alphabet = string.ascii_letters + string.digits
    # Credentials, keys and words made up for the test.
    parts = [lambda: "".join(pick.choices("0123456789abcdef", k=pick.choice([8, 32, 64]))), lambda: "".join(pick.choices(alphabet, k=24)) + "7x", lambda: 'token = "abc123XY"', lambda: "password: hunter22222", lambda: "plain words, é 😀", lambda: "AKIA" + "Q" * 16]
    texts = [pick.choice([" ", "\n", ", "]).join(pick.choice(parts)() for _ in range(n)) for n in (3, 40, 400) for _ in range(12)] + ["0123456789abcdef" * 600]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (secret_scan.BLOCK, 50):
        monkeypatch.setattr(secret_scan, "BLOCKS", secret_scan.BLOCKS.replace(str(secret_scan.BLOCK), str(block)))
        for r in secret_scan.secret_report(docs).collect():
            assert r.base_sha256 == sha(fixed_forms(texts[r.doc_id]))
            by_entropy = [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith("entropy")]
            assert by_entropy == entropy_spans(texts[r.doc_id])
        for r in secret_scan.mask_secrets(docs).collect():
            spans, expected, at = [tuple(map(int, s.split(":")[1:])) for s in fixed_forms(texts[r.doc_id]).split(",") if s] + entropy_spans(texts[r.doc_id]), "", 0
            for start, end in sorted(spans):
                expected, at = expected + texts[r.doc_id][at:start] + ("[SECRET]" if start >= at else ""), max(at, end)
            assert r.text == expected + texts[r.doc_id][at:]


def test_share_of_random_keys_found_by_alphabet(spark):
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"base32": upper + "234567", "upper": upper + digits, "lower": lower + digits, "mixed": upper + lower + digits, "base64": upper + lower + digits + "+/"}
    pick = random.Random(5)
    # Keys made up for the test.
    keys = [(f"{name} {n}", f"key {''.join(pick.choices(alphabet, k=n))} here") for name, alphabet in alphabets.items() for n in (20, 32) for _ in range(300)]
    found = Counter(r.doc_id for r in secret_scan.secret_report(spark.createDataFrame(keys, "doc_id string, text string")).where("spans <> ''").collect())
    assert all(found[kind] >= 0.9 * 300 for kind, _ in keys), found
    # Letters without a digit, made up for the test, and words that are as long.
    texts = [(0, "XQZRTVBNKLPWMCFGHJDS"), (1, "xKqZrTvBnWpLmCfGhJdS"), (2, "Donaudampfschifffahrtsgesellschaft getElementsByClassName"), (3, "internationalizations some-long-title-of-an-article ------------------------")]
    report = secret_scan.secret_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id for r in report if r.spans} == {0, 1}


def test_key_numbers_are_minimal_and_perfect():
    for n in (0, 1, 2, 63, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
        numbering = perfect_hash.build(keys)
        assert sorted(perfect_hash.find(numbering, keys).tolist()) == list(range(len(keys)))


def test_mixture_follows_unequal_weights(spark):
    pick = random.Random(6)
    rows = [(i, "x" if i % 3 else "y", " ".join(["w"] * pick.randint(1, 30)), pick.choice([0.5, 1.0, 2.0, None])) for i in range(900)]
    docs = spark.createDataFrame(rows, f"doc_id long, source string, text string, {mixing.QUALITY} double")
    report = {r.doc_id: r for r in mixing.mixture_report(docs, (2.0, 1.0), 0.6, 2.0).collect()}
    # Keys from the ids; documents in their order until the next one would lead away from the target.
    keys = {r.doc_id: r.key for r in docs.select("doc_id", mixing.sampling_key(F.coalesce(mixing.QUALITY, F.lit(1.0))).alias("key")).collect()}
    total = sum(len(text.split()) for _, _, text, _ in rows)
    for source, share in (("x", 2 / 3), ("y", 1 / 3)):
        target, running, expected = 0.6 * total * share, 0, set()
        for i, _, text, _ in sorted((r for r in rows if r[1] == source), key=lambda r: keys[r[0]]):
            if running + len(text.split()) / 2 > target:
                break
            running += len(text.split())
            expected.add(i)
        assert {i for i, r in report.items() if r.taken and rows[i][1] == source} == expected
    taken = {w: [report[i].taken > 0 for i, *_, weight in rows if weight == w] for w in (0.5, 2.0)}
    assert np.mean(taken[2.0]) > np.mean(taken[0.5]) + 0.2


def test_fingerprints_of_unspaced_texts_follow_small_edits(spark):
    pick = random.Random(7)
    texts = ["".join(chr(first + pick.randrange(n)) for _ in range(600)) for first, n in ((0x4E00, 2000), (0x0E01, 46), (0x61, 26))]
    rows = [(text, text[:300] + "x" + text[301:], text[:300] + text[:299:-1]) for text in texts]
    df = spark.createDataFrame(rows, "text string, edited string, half string")
    for column in df.columns:
        df = fingerprints.add_signature(df, column, f"{column}_signature")
    alike = df.select(*(fingerprints.likeness(df.text_signature, df[f"{c}_signature"]).alias(c) for c in ("edited", "half"))).collect()
    assert all(r.edited > 0.8 and 0.2 < r.half < 0.8 for r in alike), alike


GNU = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

"""
THIRD = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n\n"
DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'


def test_each_standard_notice_gets_its_own_name(spark):
    notices = {
        "AGPL-3.0-or-later": GNU.format("program", "Affero General Public License", "3"),
        "GPL-2.0-or-later": GNU.format("program", "General Public License", "2"),
        "GPL-3.0-or-later": GNU.format("program", "General Public License", "3"),
        "LGPL-2.1-or-later": GNU.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0-or-later": GNU.format("library", "Lesser General Public License", "3"),
        "BSD-2-Clause": BSD + DISCLAIMER,
        "BSD-3-Clause": BSD + THIRD + DISCLAIMER,
        "CC0-1.0": "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    }
    # Unknown versions and wordings of stricter licences are not taken for their neighbours.
    unknown = ["Licensed under CC BY-NC-ND 3.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 4.0 International License."]
    assert license_scan.find_licenses(spark.createDataFrame(list(enumerate(unknown)), "doc_id long, text string")).collect() == []
    notices |= {license: text for license, text in license_scan.TEMPLATES if license not in notices}
    found = license_scan.find_licenses(spark.createDataFrame(list(notices.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((license, license) for license in notices)


def test_similarity_is_the_dice_coefficient_of_the_best_passage(spark):
    pick = random.Random(11)
    texts, expected = [], {}
    for license, text in license_scan.TEMPLATES:
        words = re.findall(r"[^\W_]+", text.lower())
        if len(words) < 30 or license.startswith("BSD"):  # the notices of these licences begin alike
            continue
        pairs = set(zip(words, words[1:], strict=False))
        changed = list(words)
        # Any word but those by which licences are told apart.
        at = pick.choice([i for i in range(5, len(words) - 5) if words[i] not in license_scan.STRICTER and not words[i].isdigit()])
        changed[at] = "otherwise"
        best = (0, 0.0)
        for a in range(len(changed)):
            for b in range(a + 1, len(changed)):
                own = set(zip(changed[a:b], changed[a + 1 : b + 1], strict=True))
                shared = len(own & pairs)
                best = min(best, (len(own) + len(pairs) - 3 * shared, -2 * shared / (len(own) + len(pairs))))
        expected[len(texts)] = round(-best[1], 9)
        texts.append((len(texts), " ".join(changed)))
    found = license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: round(r.similarity, 9) for r in found if len(found) == len(texts)} == expected


def test_licenses_inside_comments_and_longer_lines(spark):
    mit = next(text for license, text in license_scan.TEMPLATES if license == "MIT" and len(text) > 100)
    mit = f"MIT License\n\nCopyright (c) 2020 A. Writer\n\n{mit}\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED AS IS"
    comment = "\n".join(f"# {line}" for line in mit.replace(", ", ",\n").split("\n")) + "\nimport os"
    header = "\n".join(f" * {line}" for line in (BSD + THIRD + DISCLAIMER).split("\n"))
    notice = "first line\nCopyright 2020 A. Writer. Released under the MIT License. See the file LICENSE for the whole text."
    other = "This page is about the GNU General Public License and who may redistribute it under the terms of the law."
    docs = spark.createDataFrame(list(enumerate([comment, mit.replace("\n", " "), header, notice, other])), "doc_id long, text string")
    found = sorted((r.doc_id, r.license, r.unit, r.position) for r in license_scan.find_licenses(docs).collect())
    assert found == [(0, "MIT", "paragraph", 0), (1, "MIT", "line", 0), (2, "BSD-3-Clause", "paragraph", 0), (3, "MIT", "line", 1)]


OPERATORS = {
    "quality": quality.quality_report,
    "keep_good": quality.keep_good,
    "secrets": secret_scan.secret_report,
    "mask": secret_scan.mask_secrets,
    "similar": ngram_join.join_similar,
    "one_of_each": ngram_join.one_of_each,
    "passages": passages.passage_report,
    "mixture": lambda df: mixing.mixture_report(df.withColumn(mixing.QUALITY, F.lit(1.0)), *MIX),
    "pieces": lambda df: piece_encoding.encode(df, tokenizer("piece_bpe_32k.model")),
    "fingerprints": fingerprints.fingerprint_report,
    "licenses": license_scan.find_licenses,
}
