"""Links between similar sets, and families of crowded regions, against comparing every pair."""

import numpy as np
import pytest

from trailframe.llm import near_dedup


def _components(n, pairs):
    label = list(range(n))
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def _sets(rng):
    """Variants of a few templates, some of them close to each other, and an empty set."""
    sets = [set()]
    for _ in range(6):
        template = rng.integers(0, 2**60, rng.integers(1, 90))
        for _ in range(25):
            kept = template[rng.random(len(template)) < rng.choice([0.6, 0.9, 0.97])]
            sets.append({*kept.tolist(), *rng.integers(0, 2**60, rng.integers(0, 6)).tolist()})
    return sets


@pytest.mark.parametrize("percent", [80, 85, 100])
@pytest.mark.parametrize("sides", [False, True])
def test_similar_sets_equal_all_pairs(percent, sides):
    rng = np.random.default_rng(percent)
    for _ in range(5):
        sets = _sets(rng)
        n = len(sets)
        left = rng.integers(0, 2, n) if sides else None
        alike = lambda x, y: x and y and 100 * len(x & y) >= percent * len(x | y)
        pairs = [(i, j) for i in range(n) for j in range(i) if alike(sets[i], sets[j]) and (left is None or left[i] != left[j])]
        hashes = np.array([h for s in sets for h in sorted(s)], np.uint64)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
        a, b = near_dedup.similar_sets(np.arange(n), hashes, starts, percent, left)
        assert _components(n, zip(a, b)) == _components(n, pairs)


def test_crowded_regions_are_families(spark):
    """Forty signatures that share six values and no more: most are further apart than neighbours are compared."""
    depth = near_dedup.region_depth(85)
    signs = np.random.default_rng(4).integers(0, 2**16, (60, near_dedup.VALUES))
    signs[:40, :depth] = 5
    signs[40:45, :depth] = 6
    rows = [(i, bytearray(s.astype(">u2").tobytes())) for i, s in enumerate(signs)]
    edges = near_dedup.forest_neighbours(spark.createDataFrame(rows, "_id long, signature binary")).collect()
    assert _components(60, [(e["a"], e["b"]) for e in edges]) == [0] * 40 + list(range(40, 60))
