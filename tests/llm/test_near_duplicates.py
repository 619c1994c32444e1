from __future__ import annotations

import random

import numpy as np
import pytest

from meteospark.llm import near_duplicates
from meteospark.llm.shingles import PIECE, text_bytes, words

SPACES = " \t\n\r\x0b\x0c"


def sets(text: str | None) -> set[tuple[str, ...]]:
    for c in SPACES:
        text = (text or "").replace(c, " ")
    found = [w.translate({k: k + 32 for k in range(65, 91)}) for w in text.split(" ") if w]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def expected(rows: dict[int, str | None]) -> dict[int, int]:
    held, group = {i: sets(t) for i, t in rows.items()}, {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                both = len(held[a] & held[b])
                if both and 100 * both >= 75 * len(held[a] | held[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def texts() -> dict[int, str | None]:
    """Invented words: copies, edited copies, chains of edits, and texts that only share a part."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(5))
    rows: dict[int, str | None] = {1: None, 2: "", 3: " \n\t", 4: "One two", 5: "one  TWO", 6: "one two three", 7: "É a b c d", 8: "é a b c d",
                                   9: "a b c d e f", 10: "a b c d e f"}
    base = [word() for _ in range(120)]
    for k in range(30):
        other = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4, 6])):
            other[at] = word()
        rows[100 + k] = " ".join(other).title()
    chain = [word() for _ in range(100)]
    for k in range(12):
        chain = chain[4:] + [word() for _ in range(4)]
        rows[200 + k] = "\n".join(chain)
    for k in range(10):
        rows[300 + k] = " ".join(base[:40] + [word() for _ in range(60)])
    return rows


@pytest.mark.parametrize("block", [1500, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    """Also when a group must be dealt into many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, digest string")
    got = near_duplicates.near_duplicates(docs).collect()
    group = expected(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets(t)), group[i], group[i] == i) for i, t in rows.items()}
    assert len(got) == len(rows)


def test_large_groups_grow_in_proportion(spark, monkeypatch):
    """Copies linked to their centre meet in one block each, however many there are."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 10)
    groups = spark.range(400).selectExpr("0L as centre", "id", "100L as n_shingles", "40L as blocks")
    first = near_duplicates._with_centres(groups)
    assert first.count() == 399 + 40 and first.where("not late").count() == 40
    links = spark.range(1, 397).selectExpr("id as a", "0L as b")
    apart = near_duplicates._apart(groups, links)
    assert sorted(r.id for r in apart.collect()) == [397, 398, 399]
    units = {}
    for r in near_duplicates._with_all(groups, apart).collect():
        units.setdefault(r.unit, set()).add(r.id)
    assert all(set(range(400)) == set().union(*(u for u in units.values() if i in u)) for i in (397, 398, 399))
    assert sum(map(len, units.values())) <= 400 + 3 * 40


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_a_long_text_has_the_hashes_of_its_words():
    import pyarrow as pa

    text = " ".join(f"w{k}" for k in range(PIECE // 2))
    long, _ = words(*text_bytes(pa.array([text])))
    some, counts = words(*text_bytes(pa.array(["w0 w1", f"w{PIECE // 2 - 1}"])))
    assert len(long) == PIECE // 2 and counts.tolist() == [2, 1]
    assert np.array_equal(long[[0, 1, -1]], some) and len(np.unique(long)) == len(long)


def test_texts_without_a_group_are_not_shuffled(spark):
    texts = spark.range(20_000).selectExpr("id - 10000 AS id", "'text' AS text")
    wanted = texts.where("id % 100 = 0").select("id")
    got = {r.id for r in near_duplicates._without_most_others(texts, wanted).collect()}
    assert {r.id for r in wanted.collect()} <= got and len(got) < 250
