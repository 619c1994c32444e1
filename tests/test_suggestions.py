"""Suggested cities against comparing every text with every city."""

from __future__ import annotations

import random

from meteospark.operators.suggestions import suggest_cities


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(text: str) -> str:
    return " ".join(w for w in text.lower().split(" ") if w)


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    word = lambda most: "".join(rng.choice("abé") for _ in range(rng.randint(1, most)))
    cities = {" ".join(word(7).title() for _ in range(rng.randint(1, 3))) for _ in range(60)} | {"X" * 400 + " Bay", "Zq  Wv"}
    texts = {word(9) + rng.choice(["", " ", "  " + word(5)]) for _ in range(250)} | {"x" * 399 + "y bay", "zq wv", "ZQ  WV", "All ", " ", "", "qqqqqqqq", "q"}
    expected = {}
    for text in texts:
        if plain(text) in ("", "all") or text.lower() in {c.lower() for c in cities}:
            continue
        ranked = []
        for city in cities:
            words = plain(city).split(" ")
            least = min(plain_distance(plain(text), " ".join(words[:n])) for n in range(1, len(words) + 1) if abs(len(" ".join(words[:n])) - len(plain(text))) <= 2 or n == 1)
            ranked.append((least, len(city), city.encode(), city))
        best = min(ranked)
        expected[text] = (best[3], best[0]) if best[0] <= 2 else (None, None)
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    got = suggest_cities(frame([*texts, None, "q"], "text"), frame([*cities, None], "city")).collect()
    assert len(got) == len(expected) and {r.typed_text: (r.suggested_city, r.edits) for r in got} == expected
