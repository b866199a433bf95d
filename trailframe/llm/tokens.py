"""Tokenizer files in Spark's Python workers, with each distinct word encoded once."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words whose ids a worker keeps from one batch to the next; others are encoded again in each batch.
KEPT_WORDS = 300_000
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Ids of words that the tokenizer treats independently of each other."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.kept: dict[str, bytes] = {}
        self.lowers = self.tokenizer.normalizer is not None

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        """Plain English words go straight to the model: nothing normalises or splits them further."""
        others = []
        for w in words:
            bare = w if self.lowers else w.removeprefix(" ")
            if not (bare.isascii() and bare.isalpha()):
                others.append(w)
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for w in words:
            bare = w if self.lowers else w.removeprefix(" ")
            if bare.isascii() and bare.isalpha():
                # In byte-level vocabularies, U+0120 stands for a blank.
                start = w.lower() if self.lowers else w.replace(" ", "\u0120")
                yield array("I", [t.id for t in self.model.tokenize(start)]).tobytes()
            else:
                yield array("I", next(rest).ids).tobytes()

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after the other, and how many each word has."""
        found = [self.kept.get(w) for w in words]
        missing = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(missing), 20_000):
            some = missing[at : at + 20_000]
            for i, ids in zip(some, self._encoded([words[i] for i in some])):
                found[i] = ids
                if len(self.kept) < KEPT_WORDS:
                    self.kept[words[i]] = ids
        return np.frombuffer(b"".join(found), np.uint32), np.array([len(ids) // 4 for ids in found], np.int64)


@functools.lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def blocks(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` bytes of text (a longer text is a part of its own), to bound memory."""
    ends = string_buffers(batch["text"])[1][1:]
    inner = np.searchsorted(ends, np.arange(most, ends[-1] if len(ends) else 0, most))
    cuts = np.unique(np.concatenate([[0], inner, [len(ends)]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(int(a), int(b - a))


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one row and each text's start in them, with the last end; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def strings_between(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Strings from each of ``cuts`` to the next, over the same bytes."""
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(data))
