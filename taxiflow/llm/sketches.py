"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch holds the k smallest distinct hashes of a text's shingles.  The
bottom k of two sketches' union is the union's sketch, so sketches of parts
merge into one of the whole, and tell resemblance, containment and the number
of distinct shingles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxiflow.llm.simhash import shingle_hashes

SIZE = 128
WIDTH = 5


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of the union of what two sketches stand for."""
    return np.union1d(a, b)[:size]


def sketch(text: str | None, size: int = SIZE, width: int = WIDTH) -> np.ndarray:
    """The `size` smallest distinct shingle hashes, rising; none for a text without words."""
    found = np.zeros(0, np.uint64)
    for hashes in shingle_hashes(text, width):
        found = merge(found, hashes, size)
    return found


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two empty sketches."""
    union = merge(a, b, size)
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def distinct_count(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact for a sketch that isn't full."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    if not len(a):
        return 1.0
    both = resemblance(a, b, size) * distinct_count(merge(a, b, size), size)
    return min(1.0, both / distinct_count(a, size))


def encode(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs` (doc_id, text); equal texts have equal fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([encode(sketch(t.as_py())) for t in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")
