"""Each stage from raw documents to a mix, over rows with missing and repeated ids and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key int, row string, taken int, n_lines string, row_key string"
RNG = random.Random(21)
VOCABULARY = ["".join(RNG.choice("aeioulmnrst") for _ in range(RNG.randint(3, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def documents(spark, rows):
    """Rows (doc_id, text); each has its place in ``key``, so tests can tell rows with one id apart."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), k, "r", 7, "n", "x") for k, (i, t) in enumerate(rows)], COLUMNS)


def kept(frame) -> list[int]:
    return sorted(r.key for r in frame.collect())


def test_one_of_each_group_of_near_copies_stays(spark):
    text, other = prose(80), prose(80)
    docs = documents(spark, [(7, text), (7, other), (8, f"{text} more"), (None, text), (None, other), (9, None), (9, ""), (7, prose(60))]).coalesce(1)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.schema == docs.schema and kept(got) == [0, 1, 5, 6, 7]


def test_only_documents_with_whole_items_go(spark, tmp_path):
    item = prose(30)
    spark.createDataFrame([(1, item), (2, "42"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(7, f"{prose(9)} {item}"), (7, "The answer is 42"), (None, item), (None, prose(50)), (8, None)])
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and kept(got) == [1, 3, 4]


def test_repeated_lines_go_and_other_columns_stay(spark):
    line = "This line is long enough and very many hold it"
    docs = documents(spark, [(i, f"own {i}\n{line}") for i in range(6)] + [(None, line), (3, "other")])
    got = {r.key: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert {k: r.text for k, r in got.items()} == {i: f"own {i}" for i in range(5)} | {5: f"own 5\n{line}", 6: line, 7: "other"}
    assert all((r.n_chars, r.n_lines, r.taken, r.row) == (len(r.text), "n", 7, "r") for r in got.values())


def test_toxic_documents_go(spark, tmp_path):
    # Made-up insults.
    rows = [(i, prose(30) + (" you idiot" if i % 4 == 0 else "")) for i in range(300)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, rows + [(None, prose(30)), (500, None)])
    got = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert len(set(kept(got)) ^ ({i for i in range(300) if i % 4} | {300, 301})) <= 6


@pytest.mark.parametrize("again", [False, True])
def test_mix_keeps_documents_with_missing_and_repeated_ids(spark, again):
    texts = [(None, "one"), (None, "one two"), (7, "one two three"), (7, "one two three four"), (7, "one two three four"), (8, "one two three four five")]
    docs = documents(spark, texts)
    got = corpus_pipeline.mix_sources(spark, docs, "")
    if again:
        got = corpus_pipeline.mix_sources(spark, got, "")
    assert kept(got) == list(range(6)) and all(r.taken == len(r.text.split()) for r in got.collect())
