"""Fast batch encoding with a word-splitting tokenizer.

Where a tokenizer drops white space before it looks for pieces, a text's ids
are its words' ids joined. Each word is then encoded once per task and
looked up afterwards, which is several times faster on natural text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from curio.llm.words import gather, split_words

#: Words whose ids a Python worker remembers between batches.
REMEMBERED_WORDS = 500_000


class Spelling(dict):
    """How a tokenizer's pre-tokenizer spells each character, for str.translate."""

    def __init__(self, tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


class WordEncoder:
    """Encodes texts word by word with the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.spelling = Spelling(self.tokenizer)
        self.plain = self._shortcut()

    def _shortcut(self, probe: str = "Probé.,") -> bool:
        """Whether the tokenizer lower-cases, and splits off runs of letters, as the fast way for such words assumes."""
        pieces = [t.id for part in ("probé", ".,") for t in self.tokenizer.model.tokenize(part.translate(self.spelling))]
        return self.tokenizer.encode(probe, add_special_tokens=False).ids == pieces

    def _letters(self, word: str) -> bytes:
        """The ids of a lower-case word of letters, or of a run of full stops and commas."""
        ids = self.known.get(word)
        if ids is None:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))], self.width).tobytes()
            self._remember(word, ids)
        return ids

    def _remember(self, word: str, ids: bytes) -> None:
        if len(self.known) < REMEMBERED_WORDS:
            self.known[word] = ids

    def _encode(self, words: list[str]) -> list[bytes]:
        found: list[bytes | None] = []
        for word in words:
            if self.plain and (word.isascii() or ("Σ" not in word and is_normalized("NFC", word))):
                lower = word.lower()
                stem = lower.rstrip(".,")
                if stem.isalpha():
                    tail = lower[len(stem) :]
                    found.append(self._letters(stem) + self._letters(tail) if tail else self._letters(stem))
                    continue
            found.append(self.known.get(word))
        new = [i for i, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in new], add_special_tokens=False)
        for i, one in zip(new, encoded, strict=True):
            found[i] = np.array(one.ids, self.width).tobytes()
            self._remember(words[i], found[i])
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): the ids of text i are ids[offsets[i]:offsets[i + 1]]; null texts have none."""
        offsets, words = split_words(texts)
        if not len(words):
            return np.zeros(len(offsets), np.int64), np.zeros(0, self.width)
        coded = words.dictionary_encode()
        pieces = self._encode(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.width.itemsize
        starts, which = np.cumsum(lengths) - lengths, np.asarray(coded.indices)
        ids = np.frombuffer(b"".join(pieces), self.width)[gather(starts[which], lengths[which])]
        return np.concatenate([[0], np.cumsum(lengths[which])])[offsets], ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, loaded once per Python worker."""
    return WordEncoder(path)
