"""Each operator against a plain version of its rule, on small rows made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meteospark.llm import decontamination, fingerprints, line_dedup, mixing, quality, quotations, toxicity, warc
from meteospark.session import fresh_folder

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("aeioulmnrst") for _ in range(RNG.randint(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_fingerprints_estimate_and_merge(spark):
    a, b, c = prose(900), prose(300), prose(300)
    rows = [(1, f"{a} {b}", f"{a} {c}"), (2, a, a.upper()), (3, None, ""), (4, "", b), (5, a, f"{a} {b}"), (6, "one two", "one two")]
    sketch = lambda c: fingerprints.fingerprint(F.col(c))
    got = {r.id: r for r in spark.createDataFrame(rows, "id int, x string, y string").select(
        "id", sketch("x").alias("p"), sketch("y").alias("q")).select(
        "id", "p", "q", fingerprints.resemblance(F.col("p"), F.col("q")).alias("like"),
        fingerprints.containment(F.col("p"), F.col("q")).alias("within"),
        fingerprints.distinct_shingles(F.col("p")).alias("n"),
        fingerprints.merged(F.col("p"), F.col("q")).alias("both")).collect()}
    assert got[1].like == pytest.approx(0.6, abs=0.15) and got[1].n == pytest.approx(1196, rel=0.3)
    assert got[2].like == 1 and got[2].p == got[2].q == got[2].both
    assert got[3].like == 1 and got[3].p == "" and got[4].like == 0
    assert got[5].within == pytest.approx(1, abs=0.2) and got[6].n == 1


def test_items_are_found_with_small_edits_only(spark):
    items = [(k, prose(30)) for k in range(8)] + [(90, None), (91, "of the"), (92, None)]
    edited = items[1][1].split()
    edited[3], edited[20:21] = "changed", []
    scrambled = items[2][1].split()
    RNG.shuffle(scrambled)
    docs = [(1, f"{prose(101)}\n{items[0][1].upper()} {prose(50)}"), (2, f"{prose(3)} {' '.join(edited)}"), (3, " ".join(scrambled)),
            (4, prose(500)), (5, None), (6, ""), (7, items[5][1]), (7, items[5][1]), (None, items[6][1]), (8, f"{items[3][1]} {items[4][1]}")]
    frame = lambda rows, c: spark.createDataFrame(rows, f"{c} long, text string")
    found = decontamination.find_items(frame(docs, "doc_id"), frame(items, "item_id"))
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == sorted([(1, 0, 0), (2, 1, 2), (7, 5, 0), (7, 5, 0), (None, 6, 0), (8, 3, 0), (8, 4, 0)], key=str)
    assert decontamination.find_items(frame(docs, "doc_id"), frame([], "item_id")).count() == 0


def test_short_items_are_found_at_every_place_and_length(spark):
    """Each item with as many edits as it may have, at all distances from the start of a text."""
    items, docs = [], []
    for k in range(480):
        item = prose(8 + k % 20).split()
        edited = list(item)
        for at in RNG.sample(range(len(item)), int(0.2 * len(item))):
            edited[at] = RNG.choice(["", "changed", f"{edited[at]} added"])
        items.append((k, " ".join(item)))
        docs.append((k, f"{prose(k % 7)} {' '.join(edited)} {prose(5)}"))
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id for r in found.collect() if r.doc_id == r.item_id}
    short = {k for k in range(480) if 8 + k % 20 < decontamination.PIECED}
    assert short <= got and len(got) >= 0.98 * len(docs)


def test_items_of_few_words_and_without_spaces_are_found(spark):
    items = [(1, "Who wrote Faust?"), (2, "42"), (3, "水は何度で沸騰しますか"), (4, "长江有多长"), (5, " \n"), (6, "one two three four five six seven")]
    docs = [(1, f"{prose(5)} who  wrote\nfaust? 42 42"), (2, "who then wrote faust? 421"), (3, "問題：水は何度で沸とうしますか。"), (4, "请问长江有多长？"),
            (5, "长江有多么长"), (6, "one two three four five six"), (7, "seven one two three four five six seven"), (8, "who wrote"), (9, "faust?")]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (1, 2, 0), (3, 3, 2), (4, 4, 0), (5, 4, 1), (6, 6, 1), (7, 6, 0)]


def test_toxic_and_poor_texts_score_apart(spark):
    """Made-up insults, one of them no known word; poor texts are made of signs."""
    docs, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        text = prose(40).split()
        if bad:
            text[7:7] = ["you", RNG.choice(["Idiot", "zzyrkaly", "zzyrkon"])]
        docs.append((i, " ".join(text) if i % 3 else " ".join(f"{w}%%%" for w in text), i))
        labels.append((i, int(i % 3 > 0), int(bad)))
    docs += [(900, None, 0), (901, "", 0), (902, "  \n", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    taught, asked = known.where("doc_id < 400"), {i: (q, t) for i, q, t in labels if i >= 400}
    trained = toxicity.train(table, taught)
    toxic = {r.doc_id: r.score for r in toxicity.score(table, trained).collect()}
    good = {r.doc_id: r.score for r in quality.score(table, quality.train(table, taught)).collect()}
    assert len(toxic) == len(good) == len(docs) and all(0 <= s <= 1 for s in [*toxic.values(), *good.values()])
    assert sum((toxic[i] >= 0.5) == bool(t) for i, (_, t) in asked.items()) >= 0.97 * len(asked)
    assert sum((good[i] >= 0.5) == bool(q) for i, (q, _) in asked.items()) >= 0.97 * len(asked)
    kept = toxicity.without_toxic(table, trained)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {i for i, s in toxic.items() if s < 0.5}


def test_replies_find_the_messages_they_quote(spark):
    """Made-up messages; two threads start with the same words."""
    quote = lambda t: "\n".join(f"> {line}" for line in t.split("\n"))
    hello, first, other = "Hello all", "First answer\nin two lines", "Another answer"
    a = f"Ana wrote:\n{quote(hello)}\n{first}"
    b = f"{quote(hello)}\n{other}"
    rows = [(1, 1, hello), (2, 2, a), (3, 3, b), (4, 4, f"{quote(a)}\nTo the first"), (5, 5, f"{quote(b)}\nTo the other"),
            (6, 6, f"{quote('never said')}\nAlone"), (7, 7, None), (8, 8, ""), (8, 8, ""), (None, 9, hello)]
    got = {r.message_id: (r.parent_id, r.thread_id, r.turn, r.text) for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert got == {1: (None, 1, 0, hello), 2: (1, 1, 1, first), 3: (1, 1, 1, other), 4: (2, 1, 2, "To the first"),
                   5: (3, 1, 2, "To the other"), 6: (None, 6, 0, "Alone"), 7: (None, 7, 0, ""), 8: (None, 8, 0, "")}


def test_replies_that_cut_their_quotes_find_the_message(spark):
    # Made-up messages; "Yes" answers two different questions, so alone it points to neither.
    rows = [(1, 1, "Dear all\nShall we meet?\n\nWho brings\nthe cake?"), (2, 2, "> Dear all\n> Shall we meet?\nOn Monday"),
            (3, 3, "> Shall we meet?\nGladly\n> Who brings\n> the cake?\nI do"), (4, 4, "> Who brings the\n> cake?\nNot me"),
            (5, 5, "> On Monday\nToo early"), (6, 6, "> [...]\n> I do\nThanks"), (7, 7, "Dear all\nOther news"),
            (8, 8, "> Dear all\n> never said\nAlone"), (9, 9, "> > On Monday\n> Too early\nYes"), (10, 10, "> > I do\n> Thanks\nYes"),
            (11, 11, "> Yes\nWhich?"), (12, 12, "> > Thanks\n> Yes\nFine")]
    got = {r.message_id: r.parent_id for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 1, 5: 2, 6: 3, 7: None, 8: None, 9: 5, 10: 6, 11: None, 12: 10}


def test_long_threads_keep_their_turns(spark):
    # Made-up messages: a thread of 70 replies beside one of two.
    said = [f"Message number {k}" for k in range(70)]
    rows = [(k, k, (f">> {said[k - 2]}\n" if k > 1 else "") + (f"> {said[k - 1]}\n" if k else "") + said[k]) for k in range(70)]
    rows += [(100, 100, "Another start"), (101, 101, "> Another start\nIts answer")]
    got = {r.message_id: (r.parent_id, r.thread_id, r.turn) for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert got == {k: (k - 1 if k else None, 0, k) for k in range(70)} | {100: (None, 100, 0), 101: (100, 100, 1)}


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 10)
    rows = [(i, RNG.choice(["a", "b", "b", "b", "b", None, "É"]), prose(RNG.randint(1, 40))) for i in range(300)] + [(300, "a", None), (301, "z", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs).collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    source = {i: s for i, s, _ in rows}
    for r in got:
        assert r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    weight, total = {"a": 1, "b": 2, "z": 3, "É": 1, None: 2}, sum(sizes.values())
    want, free = {}, set(sizes)
    while over := {s for s in free if (total - sum(want.values())) * weight[s] > 3 * sizes[s] * sum(weight[f] for f in free)}:
        want |= {s: 3 * sizes[s] for s in over}
        free -= over
    rest = total - sum(want.values())
    want |= {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
    assert target == pytest.approx(want) and all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    assert got == mixing.mix(docs.repartition(5)).collect()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    texts = {1: "same", 2: None, 3: "same", 4: "", 5: "é\r\n\r\nx" * 900, 6: "same", 7: "other"}
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", t) for i, t in texts.items()], "page_id long, url string, html string")
    for least, revisits in ((0, {3: 1, 6: 1, 4: 2}), (4, {3: 1, 6: 1}), (5, {})):
        index = warc.write_archives(pages.repartition(2), fresh_folder(spark, "warc"), min_bytes=least)
        got = {r.id: r for r in warc.read_records(index).collect()}
        assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == revisits and set(got) == set(texts)
        for i, text in texts.items():
            payload = (text or "").encode()
            assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert got[i].payload_bytes == len(payload) and got[i].payload == (None if i in revisits else payload)


def test_common_lines_stay_in_one_document(spark):
    common, rare, short = "This line is long enough and many hold it", "This line is long enough but few do hold it", "short"
    rows = [(i, f" {common.upper() if i % 2 else common}\t\n{short}\nown {i}" + f"\n{rare}" * (i < 4)) for i in range(9)]
    rows += [(20, None), (21, ""), (None, common), (3, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, other string, n_lines int")
    got = line_dedup.drop_common_lines(docs)
    assert got.columns == ["doc_id", "text", "other", "n_lines", "n_dropped"]
    want = [(i, t if i in (8, None) else "\n".join(t.split("\n")[1:]) if t else "", len((t or "").split("\n")), int(i not in (8, None) and bool(t)))
            for i, t in rows]
    assert sorted(map(str, ((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()))) == sorted(map(str, want))


def test_full_levels_of_runs_are_merged(spark):
    runs = line_dedup.LineRuns(fan_out=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(bytes([k]), 10 * batch + k) for k in range(3)], "key binary, id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(bytes(r.key), r.last) for r in runs.common(5).collect()} == {(bytes([k]), 40 + k) for k in range(3)}
