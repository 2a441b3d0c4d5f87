"""Token counts of a document's sections from one encoding of the whole document.

Encoding each section by itself gives other tokens than training will see, as
merges may reach over a section's edge. Here a document is encoded once, and
the tokens' places in the text are joined with those of the sections. A token
that reaches over an edge counts for the section that holds most of its bytes;
with equal shares, for the earlier one.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.sources.tables import scan_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's split pattern: contractions, letters, digits and other signs with a space before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 500_000


class TokenLengths:
    """Bytes of each token of a text, with a memory for pieces seen before.

    A space between two characters that are not white space always starts a new
    piece of the pattern, so texts are cut there and each distinct part is encoded once.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, "<u4")
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.cuts = regex.compile(r"(?<=\S) (?=\S)")
        self.known: dict[str, bytes] = {}

    def _of_piece(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            found = self.sizes[self.encoding.encode_ordinary(piece)].tobytes()
            if len(piece) <= 64:
                if len(self.known) >= KEPT_PIECES:
                    self.known.clear()
                self.known[piece] = found
        return found

    def of(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, "<u4")
        first, *rest = self.cuts.split(text) if "  " in text or "\t" in text or "\r" in text else self._plain_parts(text)
        return np.frombuffer(b"".join([self._of_piece(first), *(self._of_piece(" " + part) for part in rest)]), "<u4")

    def _plain_parts(self, text: str) -> list[str]:
        parts = text.split(" ")
        return parts if text.isprintable() and all(parts) else self.cuts.split(text)


@cache
def token_lengths(path: str) -> TokenLengths:
    return TokenLengths(path)


def section_bounds(text: bytes) -> np.ndarray:
    """Edges of a text's sections: a section is a line with its line break."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.concatenate(([0], breaks, [len(text)])))


def allocate(lengths: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of tokens of each section, given the tokens' bytes in order and the sections' edges."""
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, ends, side="left") - 1
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        cuts = np.clip(edges[first[i]:last[i] + 2], starts[i], ends[i])
        owner[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(edges) - 1)


def count_section_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each section of each document: id, ``section`` (from 0), ``n_bytes`` and ``n_tokens``.

    The sections' tokens add up to those of the whole document. Null and empty
    texts have one section without tokens; rows given twice are counted twice.
    """
    def count(batches):
        for batch in batches:
            ids, sections, sizes, tokens = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                edges = section_bounds(text.encode())
                if len(edges) < 2:
                    edges = np.array([0, 0])
                n = len(edges) - 1
                ids += [doc_id] * n
                sections.append(np.arange(n))
                sizes.append(np.diff(edges))
                tokens.append(allocate(token_lengths(path).of(text), edges) if text else np.zeros(1, np.int64))
            join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())
            yield pa.RecordBatch.from_pydict({id_col: pa.array(ids, pa.int64()), "section": join(sections), "n_bytes": join(sizes), "n_tokens": join(tokens)})

    slim = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`"))
    return slim.mapInArrow(count, f"`{id_col}` long, section long, n_bytes long, n_tokens long")


def section_token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of all documents, as counted when whole documents are encoded."""
    return count_section_tokens(scan_table(spark, base_dir, "documents", ["doc_id", "text"]), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
