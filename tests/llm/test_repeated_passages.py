"""Repeated passages against a plain search for equal windows, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from meteospark.llm import repeated_passages


def plain(rows: list[tuple[int | None, str | None]], width: int) -> list[tuple]:
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, own in words:
        for at in range(len(own) - width + 1) if i is not None else ():
            window = tuple(own[at : at + width])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, own in words:
        gone = set()
        for at in range(len(own) - width + 1) if i is not None else ():
            if first[tuple(own[at : at + width])] < i:
                gone |= set(range(at, at + width))
        out.append((i, b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(own), len(gone)))
    return out


@pytest.mark.parametrize(("group", "frequent", "piece"), [(1_000_000, 250_000, 8 << 20), (500, 40, 3000)])
def test_matches_a_plain_search(spark, monkeypatch, group, frequent, piece):
    monkeypatch.setattr(repeated_passages, "GROUP_WORDS", group)
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    rng = random.Random(3)
    vocabulary = ["the", "of", "The", "é", "naïve", "x" * 30, *(f"word{k}" for k in range(60))]
    prose = lambda n: [rng.choice(vocabulary[: 3 if rng.random() < 0.5 else None]) for _ in range(n)]
    shared = [prose(n) for n in (12, 13, 14, 40, 90)]
    rows = []
    for i in range(160):
        text = prose(rng.randint(0, 60))
        for passage in rng.sample(shared, rng.randint(0, 3)):
            text += passage[rng.choice([0, 0, 1]):] + prose(rng.randint(0, 20))
        rows.append((rng.randint(-5, 400), rng.choice([" ", "\n", " \t"]).join(text)))
    rows += [(500, None), (501, ""), (502, " \n"), (None, " ".join(shared[3])), rows[4], rows[4], (2**62, rows[5][1]), (rows[6][0], rows[7][1]),
             (600, "the " * 50), (601, "the " * 70)]
    docs = spark.createDataFrame([(i, t, k, 7, "z") for k, (i, t) in enumerate(rows)], "doc_id long, text string, key int, n_words int, lost string")
    got = repeated_passages.drop_repeated_passages(docs.repartition(3))
    assert got.columns == ["doc_id", "text", "key", "lost", "n_words", "n_removed"]
    found = {r.key: (r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()}
    assert found == dict(enumerate(plain(rows, 13)))
    assert sum(r[3] for r in found.values()) > 1000


def test_empty_tables_and_tables_of_two_columns(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x a b c")], "id int, body string")
    got = repeated_passages.drop_repeated_passages(docs, "id", "body", min_words=3)
    assert sorted(map(tuple, got.collect())) == [(1, "a b c d", 4, 0), (2, "x", 4, 3)]


def test_only_suffixes_that_may_repeat_grow_branches(monkeypatch):
    words = np.random.default_rng(1).integers(0, 1 << 32, 20_000, np.uint64)
    words[15_000:15_040] = words[100:140]
    grown, branches = [], repeated_passages.branches
    monkeypatch.setattr(repeated_passages, "branches", lambda words, depth: grown.append(len(words)) or branches(words, depth))
    at = np.arange(len(words) - 12)
    lost = repeated_passages._repeated(words, at, at // 10_000, 13)
    assert np.flatnonzero(lost).tolist() == list(range(15_000, 15_028))
    assert sum(grown) < 2_000


def test_window_hashes_are_built_from_halves():
    words = np.random.default_rng(2).integers(0, 1 << 32, 40, np.uint64)
    for width in (1, 2, 3, 6, 13, 40):
        direct = [sum(int(w) * repeated_passages._BASE ** (width - 1 - k) for k, w in enumerate(words[i : i + width])) % 2**64 for i in range(41 - width)]
        assert repeated_passages._window_hashes(words, width).tolist() == direct


def test_each_window_goes_to_its_smallest_prefix():
    words = np.random.default_rng(4).integers(0, 30, 300, np.uint64)
    frequent = np.arange(64) % 3 == 0
    at = np.flatnonzero(np.arange(288) % 7 != 2)
    value, length = repeated_passages._prefixes(words, frequent)
    expected = [min((int(value[i + k]), i + k) for k in range(13) if length[i + k] <= 13 - k) for i in at.tolist()]
    best, place = repeated_passages._anchors(words, at, 13, frequent)
    assert list(zip(best.tolist(), place.tolist())) == expected
