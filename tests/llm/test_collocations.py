"""Phrase counts and scores against plain Python on invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from trailframe.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase int, count string"


def _texts():
    rng = random.Random(5)
    words = ["the", "of", "New", "york", "new", "é", "house", "x1", "tree", "中文", "a-b"]
    ends = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "; ", "!?", "\x0b"]
    texts = []
    for i in range(300):
        weights = [9, 8, 4, 4, 4, 2, 2, 2, 1, 1, 1]
        text = "".join(w + rng.choice(ends) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
        texts.append((i, text + rng.choice(["", "New York City Hall", " in the middle of the night"]), rng.choice(["en", "de", None]), 1, "x"))
    return [*texts, (None, None, None, None, None), (7, "", "en", None, None), (8, " \n", "xx", None, None), (9, "the the the the the the", "en", 1, "")]


def _expected(rows, least, longest, top):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


@pytest.mark.parametrize("least,longest,top", [(12, 5, 2000), (3, 4, 25)])
def test_matches_plain_counting(spark, least, longest, top):
    docs = spark.createDataFrame(_texts(), SCHEMA).repartition(3)
    got = [tuple(r) for r in C.collocations(docs, least, longest, top=top).collect()]
    expected = _expected(_texts(), least, longest, top)
    assert len(expected) > 20
    assert sorted(got) == sorted(expected)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_counts_through_bursts_and_spills():
    rng = np.random.default_rng(2)
    trie, got, expected = C.PhraseTrie(burst=20), Counter(), Counter()
    for _ in range(30):
        phrases = rng.integers(1, 9, (200, 4)).astype(np.uint32)
        expected.update(map(tuple, phrases.tolist()))
        trie.add(phrases)
        if trie.size > 500:
            run, counts = trie.spill(keep=500)
            assert run.tolist() == sorted(run.tolist()) and trie.size <= 500
            got.update(dict(zip(map(tuple, run.tolist()), counts.tolist())))
    run, counts = trie.spill(keep=0)
    got.update(dict(zip(map(tuple, run.tolist()), counts.tolist())))
    assert got == expected and trie.size == 0
