"""Toxicity scores from gradient-boosted trees over dense text features.

Features are rates, so they work for texts of any length: words of an abusive lexicon, such
words near a second person, capitals, punctuation and obfuscated spellings. The lexicon has a
short list of insults and the word stems that mark toxic texts among labelled rows, which
covers inflected forms and other languages. Scores are calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.shingles import LOWER, constants, small_pieces, text_bytes
from meteospark.session import cut_lineage, release

#: Insults in English, German, French and Spanish.
INSULTS = (
    "idiot moron stupid dumb loser scum trash garbage pathetic worthless disgusting clown jerk creep freak "
    "dumm dummkopf trottel depp versager abschaum erbärmlich wertlos widerlich blöd schwachkopf "
    "imbécile stupide crétin abruti débile minable pathétique ordure dégoûtant bouffon raclure "
    "idiota imbécil estúpido estúpida tonto tonta basura escoria patético patética inútil asqueroso payaso cretino")
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes vosotros"
#: Labelled rows that the model is fitted on at most, chosen by a hash of the id.
TRAINING_ROWS = 10_000
#: Lengths of learned stems; a shorter word is its own stem.
STEM_BYTES = (4, 6, 9, 12)
#: Toxic texts that must hold a stem before it is learned.
LEAST_TEXTS = 3
NEAR = 5

_PART = np.zeros(256, bool)  # bytes of words: letters, digits and all of non-ASCII characters
_PART[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_DIGIT, _CAPITAL, _VEIL = (np.isin(np.arange(256), list(s)) for s in (b"0123456789", bytes(range(65, 91)), b"@$*!#"))
_PUNCTUATION = ~_PART & (np.arange(256) > 32)
_FACTOR = constants(31, 1)[0]


def _codes(data: np.ndarray, begin: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """A hash of the first ``width`` bytes of each word."""
    code = np.full(len(begin), width, np.uint64)
    for k in range(width):
        byte = LOWER[data[np.minimum(begin + k, len(data) - 1)]].astype(np.uint64)
        code = code * _FACTOR + np.where(size > k, byte, 0).astype(np.uint64)
    return code


def _code_list(text: str, width: int) -> np.ndarray:
    data = np.frombuffer(" ".join(w for w in text.split()).encode(), np.uint8)
    begin = np.flatnonzero(_PART[data] & np.concatenate(([True], ~_PART[data[:-1]])))
    size = np.diff(np.append(begin, len(data) + 1)) - 1
    return np.unique(_codes(data, begin, size, width))


def _in(sorted_codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    if not len(sorted_codes):
        return np.zeros(len(code), bool)
    return sorted_codes[np.minimum(np.searchsorted(sorted_codes, code), len(sorted_codes) - 1)] == code


_INSULTS, _YOU = _code_list(INSULTS, 7), _code_list(SECOND_PERSON, 7)


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, size and row of each word of a piece."""
    part = _PART[data]
    begin, end = part.copy(), part.copy()
    begin[1:] &= ~part[:-1]
    end[:-1] &= ~part[1:]
    inner = starts[(starts > 0) & (starts < len(data))]
    begin[inner], end[inner - 1] = part[inner], part[inner - 1]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end)
    return begin, end - begin + 1, np.searchsorted(starts, begin, "right") - 1


def _counts(text: np.ndarray, rows: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Per row of a piece the numbers of insults, learned stems, either of them, such words near a
    second person, capitals, punctuation marks, veiled words and words."""
    begin, size, row = _words(text, rows[:-1])
    of_words = lambda mark: np.bincount(row[mark], minlength=len(rows) - 1)
    of_bytes = lambda mark: np.diff(np.concatenate(([0], np.cumsum(mark[text])))[rows])
    insult = _in(_INSULTS, _codes(text, begin, size, 7))
    learned = np.zeros(len(begin), bool)
    for width in STEM_BYTES:
        learned |= _in(lexicon, _codes(text, begin, size, width))
    bad = insult | learned
    you = np.concatenate(([0], np.cumsum(_in(_YOU, _codes(text, begin, size, 7)))))
    at = np.arange(len(begin))
    first, end = (np.searchsorted(row, row, side) for side in ("left", "right"))
    near = bad & (you[np.minimum(at + NEAR + 1, end)] > you[np.maximum(at - NEAR, first)])
    after = text[np.minimum(begin + size, len(text) - 1)]
    next_to = np.append(begin[1:] - begin[:-1] - size[:-1] == 1, False)[: len(begin)] & (at + 1 < end)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[text])))
    within = digits[begin + size] - digits[begin]
    veiled = (_VEIL[after] & next_to) | ((within > 0) & (within < size))
    return np.stack([of_words(insult), of_words(learned), of_words(bad), of_words(near), of_bytes(_CAPITAL),
                     of_bytes(_PUNCTUATION), of_words(veiled), of_words(slice(None))], axis=1)


def features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of numbers for each text; empty texts have zeros. A very long text is counted in stretches
    that end at white space, and a second person counts for its own stretch."""
    data, rows = text_bytes(column)
    total = np.zeros((len(rows) - 1, 8))
    for first, part in small_pieces(data, rows):
        total[first : first + len(part) - 1] += _counts(data[part[0] : part[-1]], part - part[0], lexicon)
    insult, learned, bad, near, capitals, marks, veiled, words = total.T
    of_words, of_bytes = np.maximum(words, 1), np.maximum(np.diff(rows), 1)
    return np.stack([insult / of_words, learned / of_words, np.log1p(bad), near / of_words,
                     capitals / of_bytes, marks / of_bytes, veiled / of_words, np.log1p(words)], axis=1)


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = text_bytes(batch.column(0))
        for k in range(len(batch)):
            found = [np.zeros(0, np.uint64)]
            for _, part in small_pieces(data, rows[k : k + 2]):
                text = data[part[0] : part[-1]]
                begin, size, _ = _words(text, np.zeros(1, np.int64))
                found += [np.unique(_codes(text, begin, size, w)) for w in STEM_BYTES if len(begin)]
            code = np.unique(np.concatenate(found))
            same = lambda c: pa.array(np.full(len(code), batch.column(c)[k].as_py()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), same(1), same(2)], names=["stem", "label", "half"])


@dataclass
class Trees:
    """Boosted symmetric trees: each level of a tree asks one question of all rows."""

    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    steps: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def raw(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for columns, cuts, leaves in self.trees:
            out += leaves[((x[:, columns] > cuts) << np.arange(len(columns))).sum(axis=1)]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.steps).clip(0, 1)


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 24) -> Trees:
    """Logistic boosting with Newton leaves over quantile cuts."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
    base = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
    model = Trees(float(np.log(base / (1 - base))), [])
    raw = model.raw(x)
    questions = [(f, c, x[:, f] > c) for f, own in enumerate(cuts) for c in own]
    for _ in range(rounds if len(y) else 0):
        p = 1 / (1 + np.exp(-raw))
        grad, hess = y - p, p * (1 - p)
        leaf, chosen = np.zeros(len(y), int), []
        for level in range(depth):
            def gain(mark: np.ndarray) -> float:
                to = leaf + (mark << level)
                g, h = (np.bincount(to, v, 2 << level) for v in (grad, hess))
                return float((g * g / (h + 1.0)).sum())
            best = max(questions, key=lambda q: gain(q[2]))
            chosen.append(best)
            leaf = leaf + (best[2] << level)
        g, h = (np.bincount(leaf, v, 1 << depth) for v in (grad, hess))
        leaves = rate * g / (h + 1.0)
        model.trees.append((np.array([q[0] for q in chosen]), np.array([q[1] for q in chosen]), leaves))
        raw = raw + leaves[leaf]
    return model


def isotonic(raw: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to ``y``, as points to interpolate. One imagined row
    of each label at the ends keeps scores off 0 and 1."""
    order = np.argsort(raw, kind="stable")
    edge = (raw.min(), raw.max()) if len(raw) else (0.0, 0.0)
    blocks: list[list[float]] = []  # sum, weight, low, high
    for value, label in [(edge[0], 0.5), *zip(raw[order], y[order]), (edge[1], 0.5)]:
        blocks.append([label, 1, value, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, w, _, high = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w
            blocks[-1][3] = high
    at = np.array([v for b in blocks for v in (b[2], b[3])])
    return at, np.array([b[0] / b[1] for b in blocks for _ in (0, 1)])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Trees]:
    """The stem lexicon and the calibrated trees, fitted on at most ``max_rows`` labelled rows.

    Rows without a label or id are left out. Lexicon and trees are learned crosswise: the trees
    see each half of the rows through the stems of the other half, as they will see new texts.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label")).where(
        "id is not null and label is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = cut_lineage(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(
            F.broadcast(known), "id").select("text", "label", F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(2)).alias("half")), "labelled")
    counts = rows.groupBy("half", "label").count().toPandas()
    stems = rows.mapInArrow(_stems, "stem long, label long, half long").groupBy("stem").agg(
        *[F.count_if((F.col("label") == y) & (F.col("half") == h)).alias(f"n{y}{h}") for y in (0, 1) for h in (0, 1)]).where(
        f"n10 + n11 >= {LEAST_TEXTS} and n10 + n11 > n00 + n01").toPandas()

    def lexicon(halves: tuple[int, ...]) -> np.ndarray:
        total = lambda y: counts[(counts.label == y) & counts.half.isin(halves)]["count"].sum()
        toxic, clean = (sum(stems[f"n{y}{h}"] for h in halves) for y in (1, 0))
        odds = np.log((toxic + 0.5) / (total(1) + 1)) - np.log((clean + 0.5) / (total(0) + 1))
        return np.sort(stems.stem[(toxic >= LEAST_TEXTS) & (odds > 2.5)].to_numpy().astype(np.int64).view(np.uint64))

    crossed = {h: lexicon((1 - h,)) for h in (0, 1)}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = np.array(batch.column(2))
            x = np.where(half[:, None] == 0, *(features(batch.column(0), crossed[h]) for h in (0, 1)))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    table = rows.mapInArrow(measured, "x array<double>, label long").toPandas()
    # Equal features fall into the same folds in every run, whatever order rows arrive in.
    table = table.iloc[sorted(range(len(table)), key=lambda k: (tuple(table.x[k]), table.label[k]))]
    release(rows)
    x = np.array(table.x.tolist()).reshape(-1, 8)
    y = table.label.to_numpy(dtype=float)
    fold = np.arange(len(y)) % 4 == 3
    model = boost(x[~fold], y[~fold])
    model.steps = isotonic(model.raw(x[fold]), y[fold])
    return lexicon((0, 1)), model


def score(docs: DataFrame, trained: tuple[np.ndarray, Trees], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``, from 0 to 1, higher for toxic texts. Null and
    empty texts are scored by their features, which are all zero."""
    lexicon, model = trained

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(features(batch.column(1), lexicon)))], names=[id_col, "score"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(
        rows, f"`{id_col}` long, score double")


def without_toxic(docs: DataFrame, trained: tuple[np.ndarray, Trees], threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    lexicon, model = trained

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(features(batch.column(text_col), lexicon)) < threshold))

    return docs.mapInArrow(rows, docs.schema)
