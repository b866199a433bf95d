"""Vector codes against plain nearest-entry search over whole numbers, on invented vectors."""

import math

import numpy as np

from trailframe.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def _vectors(n=300, size=32):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.float32(rng.normal(0, 0.2, size))], i % 5 or None, 1) for i in range(n)]
    odd = [(1000, None, 1, 1), (1001, [], 1, 1), (1002, [None] + [0.1] * (size - 1), 1, 1), (1003, [math.nan] * size, 1, 1)]
    odd += [(1004, [math.inf] + [0.0] * (size - 1), 1, 1), (1005, [0.5] * 7, 1, 1), (1006, rows[3][1], None, None)]
    return rows + odd


def _plain(rows, parts, entries, rounds):
    kept = [(i, v) for i, v, *_ in rows if v and len(v) == 32 and all(x is not None and math.isfinite(x) for x in v)]
    whole = np.array([[math.floor(256 * x) for x in v] for _, v in sorted(kept)])
    width = whole.shape[1] // parts
    cut = [whole[:, p * width : (p + 1) * width] for p in range(parts)]
    books = [c[:entries].copy() for c in cut]
    assign = lambda c, b: ((c[:, None] - b[None]) ** 2).sum(2)
    for _ in range(rounds):
        for c, b in zip(cut, books):
            near = assign(c, b).argmin(1)
            for e in set(near.tolist()):
                b[e] = c[near == e].sum(0) // (near == e).sum()
    distances = [assign(c, b) for c, b in zip(cut, books)]
    codes = ["".join(f"{d[i].argmin():02x}" for d in distances) for i in range(len(whole))]
    return books, dict(zip(sorted(i for i, _ in kept), zip(codes, sum(d.min(1) for d in distances).tolist())))


def test_codes_match_plain_search(spark):
    table = spark.createDataFrame(_vectors(), SCHEMA).repartition(4)
    books = V.learn_codebooks(table, parts=8, entries=20, rounds=2)
    expected_books, expected = _plain(_vectors(), 8, 20, 2)
    assert all((a == b).all() for a, b in zip(books.parts, expected_books))
    got = {r["vec_id"]: (r["code"], r["error"]) for r in V.encode_vectors(table, books, ["vec_id", "code"]).collect()}
    assert got == expected


def test_search_is_exact_for_ties_and_large_numbers():
    rng = np.random.default_rng(1)
    for scale in (2, 300, 2**26):
        vectors, entries = rng.integers(-scale, scale, (500, 4)), rng.integers(-scale, scale, (40, 4))
        entries[7] = entries[3]
        distances = ((vectors[:, None] - entries[None]) ** 2).sum(2)
        nearest, best = V.nearest_entries(vectors, entries)
        assert (nearest == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_whole_table(spark, tmp_path):
    spark.createDataFrame(_vectors(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = V.embeddings_encoded(spark, str(tmp_path)).collect()
    assert len(rows) == 301 and len({r["codebooks_sha256"] for r in rows}) == 1
    by_id = {r["vec_id"]: r for r in rows}
    without_label = [r["error"] for i, r in by_id.items() if i % 5 == 0 or i == 1006]
    assert by_id[0]["label_error"] == by_id[1006]["label_error"] == sum(without_label)


def test_no_usable_vectors(spark, tmp_path):
    spark.createDataFrame(_vectors()[-7:-1], SCHEMA).filter("vec_id < 1005").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert V.embeddings_encoded(spark, str(tmp_path)).count() == 0
