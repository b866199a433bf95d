"""Text operators against plain Python on small tables: nulls, ties, repeated rows, empty tables, clashing column names."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from trailframe.llm import divergence, exact_dedup, host_reputation, line_dedup, line_quality, mixing, near_dedup, packing, substring_dedup, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, size string"


def _texts():
    """Invented words; copies, near copies, shared passages and lines, blanks and an empty text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["été", "ß", "The", "of"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = make(120), make(30)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base.upper(), make(40) + " " + passage + "\n" + make(9), passage + "  \t" + make(50)]
    texts += [f"{make(12)}\nAll rights reserved.\n{make(8)}", f"all RIGHTS reserved. \n{make(20)}", "", None, " \n ", "one", "two words", make(3000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], 7, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None, None, None), rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(docs, empty):
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs).collect()}
    assert got[6]["n_dropped"] == 0 and got[7]["n_dropped"] == 1 and "reserved" not in got[7]["text"]
    assert got[1]["text"] == "" and got[9]["n_lines"] == 1 and got[None]["text"] == "a row without an id"
    assert line_dedup.dedup_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - 19):
            if tuple(words[k : k + 20]) in seen:
                covered[k : k + 20] = [True] * 20
            seen.add(tuple(words[k : k + 20]))
        expected[i] = b" ".join(w for w, c in zip(words, covered) if not c).decode()
    rows = substring_dedup.remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["text"] == expected[r["doc_id"]] for r in rows if r["doc_id"] is not None)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_exact_copies(docs, empty):
    got = {r["doc_id"]: r for r in exact_dedup.dedup_batch(docs, docs["doc_id"] > 0).collect()}
    assert got[1]["keep_id"] == 0 and got[0]["kept"] and not got[1]["kept"]
    # Null, empty and blank texts are equal; the longest stays.
    assert {got[i]["keep_id"] for i in (8, 9, 10)} == {10} and got[None]["kept"]
    assert got[0]["text_sha256"] == hashlib.sha256("".join(_texts()[0].split()).encode()).hexdigest()
    assert exact_dedup.dedup_batch(empty, empty["doc_id"] > 0).count() == 0


def test_fuse_filter_holds_all_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    built = exact_dedup.build_filter(keys[::2])
    assert exact_dedup.in_filter(keys[::2], *built).all()
    assert exact_dedup.in_filter(keys[1::2], *built).mean() < 0.02


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r for r in near_dedup.group_near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in range(5)] == [0, 0, 0, 0, 4]
    assert got[8]["n_shingles"] == 0 and got[8]["kept"] and got[9]["kept"] and got[12]["n_shingles"] == 1
    assert near_dedup.drop_near_duplicates(docs).count() == len(_texts()) + 1 - 3
    assert near_dedup.group_near_duplicates(empty).count() == 0


def test_corpus_keeps_one_of_two_texts_that_are_four_fifths_alike(spark):
    base = _texts()[0].split()
    near = [*base[:40], "changed", *base[41:80], "changed", *base[81:]]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (base, near)]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    pair = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, pair, "").collect()] == [1]
    assert 0.63 < near_dedup.least_agreement(80) < 0.65 < near_dedup.least_agreement(85)


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_near_pair_among_many_partitions(spark, many_partitions):
    texts = _texts()
    pair = spark.createDataFrame([(1, texts[0]), (2, texts[2]), (3, texts[13])], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_duplicates(pair).collect()} == {1: 1, 2: 1, 3: 3}


def test_neighbours_across_ranges(spark, many_partitions, monkeypatch):
    """Signatures that agree only with the next one, and share a prefix in one order: each cut must be bridged."""
    monkeypatch.setattr(near_dedup, "RANGE_ROWS", 64)
    n, values = 300, near_dedup.VALUES
    signs = (np.arange(n)[:, None] * 20 + np.arange(values)) // values
    signs[:, : near_dedup.LEAST_DEPTH] = 7
    signs[:, near_dedup.DEPTH :: near_dedup.DEPTH] = np.arange(n)[:, None]
    rows = [(i, bytearray(s.astype(">u2").tobytes())) for i, s in enumerate(signs)]
    edges = near_dedup.forest_neighbours(spark.createDataFrame(rows, "_id long, signature binary")).collect()
    nodes, roots = near_dedup._star(np.array([e["a"] for e in edges]), np.array([e["b"] for e in edges]))
    assert len(nodes) == n - 1 and set(roots) == {0}


def test_mix_meets_its_targets(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    rows = mixing.mix_sources(sized).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(rows) == docs.count() and all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.mixed_documents(empty).count() == 0


def test_any_stretch_of_the_mix_holds_all_sources(spark):
    rows = [(i, "abc"[i % 3], " ".join(["word"] * 50)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mixed_documents(docs, block_words=50).collect()
    shares = {s: n / len(mixed) for s, n in Counter(r["source"] for r in mixed).items()}
    assert len(mixed) == 900 and len(shares) == 3
    for start in range(0, 900, 100):
        stretch = Counter(r["source"] for r in mixed[start : start + 100])
        assert all(abs(stretch[s] - 100 * share) < 6 for s, share in shares.items())


def test_copies_are_packed_apart(spark):
    rng = random.Random(8)
    # At most 19 pieces of one length fit in a sequence, and every length has more documents than that.
    pieces = [(i, 0, 100 + i % 7 * 50) for i in range(400)] * 2
    rng.shuffle(pieces)
    packed = packing.pack_pieces(spark.createDataFrame(pieces, "doc_id long, start long, length long")).collect()
    together = Counter((r["doc_id"], r["sequence_id"]) for r in packed)
    assert len(packed) == 800 and max(together.values()) == 1


def test_short_pieces_leave_little_padding(spark):
    rng = random.Random(2)
    for lengths in ([9] * 3000, [rng.choice([1, 5, 9, 30, 63, 127, 700, 2047, 2048]) for _ in range(3000)]):
        pieces = [(i, 0, n) for i, n in enumerate(lengths)]
        packed = packing.pack_pieces(spark.createDataFrame(pieces, "doc_id long, start long, length long")).collect()
        assert sorted((r["doc_id"], r["start"], r["length"]) for r in packed) == pieces
        filled = Counter()
        for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
            assert r["offset"] == filled[r["sequence_id"]]
            filled[r["sequence_id"]] += r["length"]
        assert sorted(filled) == list(range(len(filled))) and max(filled.values()) <= 2048
        # Two pieces of 700 leave room for short ones only, and these don't fill it.
        long = sum(n > 2000 for n in lengths) + lengths.count(700) / 2
        assert len(filled) <= max(long, sum(lengths) / 2048) * 1.02 + 1


def test_best_pattern_is_worth_most():
    rng = np.random.default_rng(6)
    for _ in range(20):
        sizes = np.unique(rng.integers(1, 40, 8))
        prices, best = rng.random(len(sizes)) * sizes, [0.0] * 61
        for room in range(1, 61):
            best[room] = max([best[room - 1], *(best[room - s] + p for s, p in zip(sizes, prices) if s <= room)])
        worth, pattern = packing.best_pattern(sizes, prices, 60)
        assert worth == pytest.approx(best[60]) == pytest.approx(pattern @ prices) and pattern @ sizes <= 60


def test_divergence_and_quality(docs, empty, spark):
    got = {r["doc_id"]: r for r in divergence.judge_by_divergence(docs).collect()}
    assert got[9]["n_words"] == 0 and got[9]["base_failed"] and not got[13]["base_failed"]
    assert divergence.judge_by_divergence(empty).count() == 0
    labels = spark.createDataFrame([(i, int(i < 7)) for i in range(14)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = line_quality.score_documents(docs, line_quality.train(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert line_quality.score_documents(empty, None).count() == 0


def test_each_language_is_its_own_reference(spark):
    """Invented texts: Chinese sentences among many more English ones, and symbols that claim to be Chinese."""
    rng = random.Random(5)
    piece = lambda: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randint(25, 40))) + rng.choice("，。")
    english = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(4)).capitalize() + "."
    symbols = lambda: "".join(rng.choices("#*$%&|<>0123456789", k=12))
    texts = [("en", " ".join(english() for _ in range(90))) for _ in range(120)]
    texts += [("zh", " ".join(piece() for _ in range(80))) for _ in range(30)] + [("zh", " ".join(symbols() for _ in range(80))), (None, texts[0][1])]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    rows = divergence.judge_by_divergence(docs, most_common=1.0).collect()
    assert len(rows) == len(texts) and {r["doc_id"] for r in rows if not r["kept"]} == {150}


def test_hosts(spark):
    urls = ["https://A.example.net/en/1?x", "http://example.com/de/2", "no address", None, "http://b.org/fr/3#t", "http://c.net"]
    pages = spark.createDataFrame([(i, u, i % 2 == 0) for i, u in enumerate(urls)], "page_id long, url string, good boolean")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in host_reputation.judge_pages(pages).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/") and got[1][2] == "example.com/de/"
    assert got[2] == got[3] == ("", "", None) and got[4][2] == "org/fr/" and got[5] == ("c.net", "", None)


def _share_after(mean, doubt, alike, n, good):
    strength = 1 / min(max(alike + doubt / (mean * (1 - mean)), 0.001), 0.5) - 1
    after = (mean * strength + good) / (strength + n)
    return after, after * (1 - after) / (strength + n + 1)


def _alike(groups):
    """Intraclass correlation of members, each (pages, good ones), in groups."""
    groups = [[m for m in g if m[0] > 0] for g in groups]
    groups = [g for g in groups if g]
    members, pages = sum(len(g) - 1 for g in groups), sum(n - 1 for g in groups for n, _ in g)
    if not members or pages <= 0:
        return 0.1
    rate = lambda g: sum(good for _, good in g) / sum(n for n, _ in g)
    between = sum(n * (good / n - rate(g)) ** 2 for g in groups for n, good in g) / members
    within = sum(good * (1 - good / n) for g in groups for n, good in g) / pages
    size = sum(sum(n for n, _ in g) - sum(n * n for n, _ in g) / sum(n for n, _ in g) for g in groups) / members
    return min(max((between - within) / (between + (size - 1) * within), 0.001), 0.5)


def test_reputation_matches_plain_python(spark):
    """Invented hosts: a bad one with 2 pages and one with 50, among mostly good ones."""
    rng = random.Random(4)
    pages = {("few.net", "net", "few.net"): [False] * 2, ("many.net", "net", "many.net"): [False] * 50, ("un.org", "org", "new.un.org"): [None]}
    for i in range(40):
        top = ("net", "org", "co.uk")[i % 3]
        pages[f"s{i // 6}.{top}", top, f"h{i}.s{i // 6}.{top}"] = [rng.random() < 0.9 - i % 5 / 20 for _ in range(rng.randint(1, 30))]
    known = {key: (len([g for g in p if g is not None]), sum(map(bool, p))) for key, p in pages.items()}

    def groups(of, key):
        return [[m for k, m in of.items() if key(k) == g] for g in {key(k) for k in of}]

    def weighed(of, alike, key):
        weights = {k: (n / (1 + max(n - 1, 0) * alike), good / (1 + max(n - 1, 0) * alike)) for k, (n, good) in of.items()}
        return weights, {g: tuple(sum(w[i] for k, w in weights.items() if key(k) == g) for i in (0, 1)) for g in {key(k) for k in of}}

    hosts = _alike(groups(known, lambda k: k[0]))
    host_weights, domains = weighed(known, hosts, lambda k: k[:2])
    domain_alike = _alike(groups(domains, lambda k: k[1]))
    domain_weights, tops = weighed(domains, domain_alike, lambda k: k[1])
    top_alike = _alike([list(tops.values())])
    top_weights, total = weighed(tops, top_alike, lambda k: 0)
    less = lambda a, b: [max(x - y, 0.0) for x, y in zip(a, b)]

    got = {r["host"]: r for r in host_reputation.host_reputation(
        spark.createDataFrame([(k[2], g) for k, p in pages.items() for g in p], "host string, good boolean")).collect()}
    assert len(got) == len(pages)
    for key, (n, good) in known.items():
        domain, top = key[:2]
        others, fine = less(total[0], top_weights[top])
        mean = (fine + 0.5) / (others + 1)
        doubt = mean * (1 - mean) / (others + 2)
        mean, doubt = _share_after(mean, doubt, top_alike, *less(tops[top], domain_weights[domain, top]))
        mean, doubt = _share_after(mean, doubt, domain_alike, *less(domains[domain, top], host_weights[key]))
        mean, doubt = _share_after(mean, doubt, hosts, n, good)
        assert got[key[2]]["quality"] == pytest.approx(mean, abs=1e-9)
        assert got[key[2]]["high"] == pytest.approx(min(1.0, mean + 1.64 * doubt**0.5), abs=1e-9)
    assert got["many.net"]["high"] < 0.5 < got["few.net"]["high"]
    none = spark.createDataFrame([], "host string, good boolean")
    assert host_reputation.host_reputation(none).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_tokens(docs, empty):
    from trailframe.llm.tokens import load_tokenizer, tokenizer_path

    path = tokenizer_path("byte_bpe_50k.json")
    for chunk, overlap in ((1 << 16, 256), (500, 6)):
        for r in token_counts.tokens_of_documents(docs, path, chunk=chunk, overlap=overlap).collect():
            if r["doc_id"] is not None:
                assert r["n_tokens"] == len(load_tokenizer(path).encode(_texts()[r["doc_id"]] or "").ids)
    packed = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect()
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_quality_training_reads_whole_texts(spark):
    """Invented texts whose bad lines all lie far behind their good ones."""
    rng = random.Random(9)
    good = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(8)) + "."
    bad = lambda: "".join(rng.choices("#*$%&|<>0123456789", k=40))
    lines = [[good() for _ in range(150)] + [(bad if i % 2 else good)() for _ in range(150)] for i in range(40)]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in line_quality.score_documents(docs, line_quality.train(docs, labels)).collect()}
    assert max(scores[i] for i in range(1, 40, 2)) < 0.5 < min(scores[i] for i in range(0, 40, 2))
    assert line_quality.spread_lines(100).tolist() == list(range(100))
    spread = line_quality.spread_lines(1000)
    assert len(set(spread.tolist())) == 100 and spread[0] == 0 and spread[-1] == 999
