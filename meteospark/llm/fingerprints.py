"""Document fingerprints: bottom-k sketches of five-word shingle hashes.

A fingerprint holds the ``k`` smallest distinct shingle hashes of a text, as Base64 of
big-endian 64-bit values. Fingerprints of parts merge into the one of their union, and two
fingerprints estimate how alike two texts are, how much of one lies in the other, and how
many distinct shingles a text has. With 128 hashes the standard error of a resemblance of
0.5 is about 0.04; texts with fewer shingles are compared exactly.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meteospark.llm.shingles import shingle_sets

K = 128


def _pack(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def _unpack(sketch: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(sketch or ""), ">u8").astype(np.uint64)


def _union(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    return np.union1d(a, b)[:k]


def fingerprint(text: Column, k: int = K) -> Column:
    """The fingerprint of a text column. Null, empty and blank texts give an empty string;
    a text of one to four words has its whole word sequence as its only shingle."""

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([_pack(s[:k]) for s in shingle_sets(texts)], pa.string())

    return sketch(text)


def _likeness(a: str | None, b: str | None, k: int) -> float:
    if a == b:
        return 1.0
    x, y = _unpack(a), _unpack(b)
    union = _union(x, y, k)
    both = np.intersect1d(x, y, assume_unique=True)
    return float(np.isin(union, both, assume_unique=True).mean()) if len(union) else 1.0


def _distinct(sketch: str | None, k: int) -> float:
    hashes = _unpack(sketch)
    return float(len(hashes)) if len(hashes) < k else (k - 1) / (float(hashes[-1]) / 2.0**64)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles in the union of two texts, from 0 to 1. Two texts
    without shingles are alike (1); a null fingerprint counts as one without shingles."""

    @F.pandas_udf("double")
    def likeness(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([_likeness(p, q, k) for p, q in zip(x, y)], dtype="float64")

    return likeness(a, b)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too, from 0 to 1; 1 if
    the first has none."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        def one(p: str | None, q: str | None) -> float:
            own = _distinct(p, k)
            whole = _distinct(_pack(_union(_unpack(p), _unpack(q), k)), k)
            return min(1.0, _likeness(p, q, k) * whole / own) if own else 1.0

        return pd.Series([one(p, q) for p, q in zip(x, y)], dtype="float64")

    return share(a, b)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""

    @F.pandas_udf("double")
    def number(x: pd.Series) -> pd.Series:
        return pd.Series([_distinct(p, k) for p in x], dtype="float64")

    return number(sketch)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together (shingles across their border excepted)."""

    @F.pandas_udf("string")
    def union(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([_pack(_union(_unpack(p), _unpack(q), k)) for p, q in zip(x, y)], dtype=object)

    return union(a, b)
