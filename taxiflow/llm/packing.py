"""Packing token sequences by bounded-space online best-fit.

Texts are tokenized where they are read; only piece lengths and checksums
move on.  Pieces are dealt into large groups, each packed by one task that
keeps a fixed number of open sequences.  A bitset keyed by free space finds
the tightest open sequence for a piece in a few integer operations; when all
are taken, the fullest closes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.staging import staged

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Pieces that one task packs; their rows take some 50 bytes each.
GROUP_PIECES = 1 << 17
OPEN_SEQUENCES = 1 << 16
#: Texts longer than this are tokenized in parts cut before a space that follows a letter.
LONG_TEXT = 1 << 20
#: White space runs of this length are encoded apart.
SPACE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")

PIECES = "piece int, start long, length long, ids_crc32 long"


class ByteBpe(tiktoken.Encoding):
    """Byte-level BPE that also takes texts with very long runs of white space.

    The split pattern looks ahead after white space, which fails on a run of
    about a million characters.  Such a run is one piece for the merges, so
    it needs no splitting; `unsplit` encodes it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str, marks: bool) -> list[int]:
        """Ids of a text; the end-of-text mark is one token if `marks`, else ordinary text."""
        found, start = [], 0
        for run in SPACE_RUN.finditer(text):
            end = run.end()
            # The last white space before a word belongs to what follows.
            if end < len(text) and not (marks and text.startswith(tuple(END_OF_TEXT), end)):
                end -= 1
            found += self._parts(text[start : run.start()], marks) + self.unsplit.encode_ordinary(text[run.start() : end])
            start = end
        return found + self._parts(text[start:], marks)

    def _parts(self, text: str, marks: bool) -> list[int]:
        encode = partial(self.encode, allowed_special="all") if marks else self.encode_ordinary
        return [i for part in text_parts(text) for i in encode(part)]


@lru_cache(maxsize=2)
def load_tokenizer(ranks_file: str) -> ByteBpe:
    """Byte-level BPE from a file with one base64 token and its rank per line."""
    with open(ranks_file, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def text_parts(text: str) -> Iterator[str]:
    """Parts of a long text whose tokens, one after another, are the tokens of the whole."""
    start = 0
    while len(text) - start > LONG_TEXT:
        cut = start + LONG_TEXT
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1 : cut + 2].isalpha()):
            cut += 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def token_ids(text: str | None, tokenizer: ByteBpe, end_id: int) -> np.ndarray:
    """Ids of a text and the id that ends every document; the end-of-text mark is one token."""
    return np.array([*tokenizer.ids(text or "", marks=True), end_id], "<u4")


def cut_points(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of pieces: all of `size` but the first, which takes the rest."""
    first = n % size or min(n, size)
    return [(0, first), *((at, size) for at in range(first, n, size))]


def token_pieces(docs: DataFrame, ranks_file: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every row; a null text is an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks_file)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(text.as_py(), tokenizer, end_id)
                rows += (
                    (row, k, at, n, crc32(ids[at : at + n].tobytes()))
                    for k, (at, n) in enumerate(cut_points(len(ids), size))
                )
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECES}")


def best_fit(lengths: list[int], size: int, open_bins: int = OPEN_SEQUENCES) -> tuple[list[int], list[int]]:
    """(bin, offset) of each length, packed in the given order into bins of `size`.

    A length goes to the open bin with the least sufficient free space.  If
    none has room, a new bin opens; with `open_bins` open, the fullest closes.
    """
    by_space: list[list[int]] = [[] for _ in range(size + 1)]
    spaces, n_open, n_bins = 0, 0, 0  # bit f of spaces: some open bin has f free
    bins, offsets = [], []
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_id = by_space[free].pop()
            n_open -= 1
            if not by_space[free]:
                spaces ^= 1 << free
        else:
            free, bin_id = size, n_bins
            n_bins += 1
        bins.append(bin_id)
        offsets.append(size - free)
        if rest := free - length:
            if n_open == open_bins:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                if not by_space[fullest]:
                    spaces ^= 1 << fullest
                n_open -= 1
            by_space[rest].append(bin_id)
            spaces |= 1 << rest
            n_open += 1
    return bins, offsets


def pack(docs: DataFrame, ranks_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of all rows of `docs` (doc_id, text) and their places in sequences of at most `size` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Every row is packed on its own, so repeated rows give repeated pieces;
    an empty or null text is one piece holding only the end id.
    """
    pieces = staged(token_pieces(docs, ranks_file, size, end_id), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        # Long pieces first: the short ones then fill what is left.
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, pieces["offset"] = best_fit(pieces["length"].tolist(), size)
        pieces["sequence_id"] = np.array(bins, np.int64) * groups + pieces["pack"]
        return pieces.drop(columns="pack")

    kind = pieces.schema["doc_id"].dataType.simpleString()
    dealt = pieces.withColumn("pack", F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {groups})"))
    return dealt.groupBy("pack").applyInPandas(
        run, f"doc_id {kind}, {PIECES}, sequence_id long, offset long"
    )
