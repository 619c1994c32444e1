"""Features of the two classifiers against plain counts, and what held-out labels may change."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meteospark.llm import jobs, quality, toxicity
from meteospark.llm.shingles import PIECE, small_pieces, text_bytes

NO_STEMS = np.zeros(0, np.uint64)


def test_features_are_plain_rates():
    """Invented insults with veiled spellings; neighbouring texts count for nothing."""
    text = "You are an IDIOT, b4d m@n!"
    got = toxicity.features(pa.array([text, None, "", "fine words here", "idiot", "you"]), NO_STEMS)
    words = 7  # "m" and "n" are parts of one veiled spelling
    assert got[0] == pytest.approx([1 / words, 0, np.log1p(1), 1 / words, 6 / len(text), 3 / len(text), 2 / words, np.log1p(words)])
    assert not got[1].any() and not got[2].any() and got[3] == pytest.approx([0, 0, 0, 0, 0, 0, 0, np.log1p(3)])
    assert got[4][3] == 0 and got[4][0] == 1


def test_runs_are_of_characters():
    text = "né€😀 a"
    code, start = quality._characters(np.frombuffer(text.encode(), np.uint8))
    assert code.tolist() == [int.from_bytes(c.encode(), "little") for c in text]
    assert start.tolist() == [len(text[:k].encode()) for k in range(len(text))]
    data, rows = text_bytes(pa.array([text, "né€", "", "xyz"]))
    bucket, row = quality._buckets(data, rows)
    # words, then runs of three and of four characters
    assert np.bincount(row, minlength=4).tolist() == [2 + 4 + 3, 1 + 1, 0, 1 + 1]
    assert set(bucket[row == 1]) & set(bucket[row == 0])


def test_very_long_texts_are_read_whole_in_stretches():
    rng = random.Random(4)
    words = ["stupid", "you", "Fine", "é", "w0rd", "x"]
    text = " ".join(rng.choice(words) for _ in range(PIECE))
    data, rows = text_bytes(pa.array(["a b", text]))
    parts = list(small_pieces(data, rows))
    assert len(parts) > 3 and parts[-1][1][-1] == rows[-1] and all(a[1][-1] == b[1][0] for a, b in zip(parts, parts[1:]))
    got = toxicity.features(pa.array([text]), NO_STEMS)[0]
    found = text.split()
    assert got[0] == pytest.approx(found.count("stupid") / len(found)) and got[7] == pytest.approx(np.log1p(len(found)))


@pytest.mark.parametrize("job, label, folds, fold, limit", [
    (jobs.toxicity_scores, "toxic", 4, 2, 0.3), (jobs.quality_scores, "quality", 3, 1, 0.5)])
def test_held_out_labels_change_no_score(spark, tmp_path, job, label, folds, fold, limit):
    rng = random.Random(6)
    held = lambda i: zlib.crc32(str(i).encode()) % folds == fold
    texts = [(i, " ".join(rng.choice(["you", "idiot", "moron"] if i % 2 else ["good", "calm", "day"]) for _ in range(9))) for i in range(240)]
    got = []
    for name, change in (("as-is", False), ("changed", True)):
        marks = [(i, 1 - i % 2 if change and held(i) else i % 2, 1 - i % 2 if change and held(i) else i % 2) for i, _ in texts]
        spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        got.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in job(spark, f"{tmp_path}/{name}").collect()})
    assert got[0] == got[1] and len(got[0]) == len(texts)
    assert all(h == held(i) and p == int(s >= limit) for i, (h, s, p) in got[0].items())
    assert all(p == i % 2 for i, (_, _, p) in got[0].items())
