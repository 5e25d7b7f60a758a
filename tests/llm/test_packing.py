"""Packing of documents into sequences: exact ids, whole coverage and little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from curio.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "  two  spaces ", "a b", " lead", "trail ", "tab\t x", "line \n next\nend", "nul\0 in side", "it's  <|endoftext|> here", "é日本語 😀 　 wide", "a  b", "\r\n\r\n x"]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_byte_encoder_gives_the_tokenizers_ids():
    plain = packing.byte_encoder(TOKENIZER)
    pick = random.Random(2)
    texts = ODD + ["".join(pick.choice(["ab", "'s", " ", " ", "\n", "é", "7", ".", "\t", "\0", "Zz"]) for _ in range(40)) for _ in range(300)]
    offsets, ids = plain.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == plain.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_a_sequence_gets_the_least_padding(monkeypatch):
    monkeypatch.setattr(packing, "WINDOW", 32)
    pick = random.Random(4)
    for _ in range(300):
        counts = dict(Counter(pick.randint(1, 32) for _ in range(pick.randint(1, 6))))
        taken = packing.fill_sequence(counts)
        assert all(taken[length] <= counts[length] for length in taken) and taken[max(counts)] >= 1
        totals = (sum(n * length for n, length in zip(chosen, counts, strict=True)) for chosen in product(*(range(n + 1) for n in counts.values())) if dict(zip(counts, chosen, strict=True))[max(counts)])
        best = min(packing.padding(total) for total in totals if total <= 32)
        assert packing.padding(sum(n * length for length, n in taken.items())) == best
