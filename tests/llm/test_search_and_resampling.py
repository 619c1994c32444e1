"""Search and resampling against plain versions of their rules, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from meteospark.llm import resampling, search

WORDS = ["a", "The", "the", "naïve", "Éa", "x1", "42", *(f"w{k}" for k in range(150))]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS[: 8 if rng.random() < 0.4 else None]) + rng.choice([" ", ", ", "\n", "-", "_\x7f"]) for _ in range(n))


def terms(text: str | None) -> list[str]:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in counts:
            norm = 25 + 75 * own.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                                * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * norm)) for t in terms(text)), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score < 0}
    return out


@pytest.mark.parametrize(("items_at_once", "piece", "bits"), [(2000, 8 << 20, 1 << 26), (7, 2000, 1 << 12)])
def test_search_equals_scoring_every_document(spark, monkeypatch, items_at_once, piece, bits):
    for name, value in (("ITEMS", items_at_once), ("PIECE", piece), ("BLOCK_BITS", bits), ("CELLS", bits)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(11)
    docs = [(i, prose(rng, rng.choice([1, 5, 30, 30, 400]))) for i in range(250)]
    docs += [(1000 + k, docs[3][1]) for k in range(30)] + [(900, None), (901, ""), (902, "-- ?"), (903, "only here")]
    items = [(k, prose(rng, rng.choice([1, 4, 25]))) for k in range(15)] + [(50, docs[3][1]), (51, None), (52, "!"), (53, "nowhere"), (54, "only")]
    index = search.Index(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    got = index.search(spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items, 10)


def test_search_over_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "item_id long, text string, score int") for rows in ([], [(1, "a b", 0), (None, "b", 1)]))
    assert search.Index(none, "item_id").search(some).count() == 0
    assert search.Index(some, "item_id").search(none).count() == 0
    found = search.Index(some.withColumnRenamed("item_id", "number"), "number").search(some)
    assert {r.number for r in found.collect()} <= {1, None}


def plain_sample(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    def buckets(text: str | None) -> list[int]:
        own = terms(text)
        return [zlib.crc32(f.encode()) % 10000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out, fit = {}, []
    for doc, text in docs:
        own = buckets(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        fit += [doc] * (len(terms(text)) >= 20)
    for rank, doc in enumerate(sorted(fit, key=lambda d: (-out[d][2], d))[: 25 * len(fit) // 100], 1):
        out[doc][3] = rank
    return {doc: tuple(row) for doc, row in out.items()}


def test_resampling_follows_its_rule(spark, monkeypatch):
    rng = random.Random(12)
    docs = [(i, prose(rng, rng.choice([3, 19, 20, 21, 40, 90]))) for i in range(400)] + [(900, None), (901, ""), (902, "?!"), (903, "one")]
    target = [prose(rng, 30).replace("w1", "w2") for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, row string, rank int").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for piece in (4 << 20, 500):
        monkeypatch.setattr(resampling, "PIECE", piece)
        got = resampling.resample(frame, wanted)
        assert got.columns == ["doc_id", "row", "n_features", "weight", "score", "rank"]
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain_sample(docs, target)


def test_resampling_reads_every_piece_of_a_large_batch(spark):
    rng = random.Random(13)
    docs = [(i, prose(rng, 30) + " " * 25_000) for i in range(300)]
    target = [prose(rng, 30) for _ in range(20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    assert sum(len(text.encode()) for _, text in docs) > 1.5 * resampling.PIECE
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain_sample(docs, target)


def test_resampling_of_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a c " * 20), (1, "a c " * 20), (2, None)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=50).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 0), (1, 1), (2, 0)]
    assert resampling.resample(docs.limit(0), docs).count() == 0
