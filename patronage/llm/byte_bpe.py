"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut in halves until the parts are short; each part is encoded by
itself and neighbours are joined. At a join only a window around the boundary
is encoded again. It grows until it starts and ends where white space follows
another character. No match of the split pattern spans such a place and the
pattern never looks back, so the tokens outside the window are final. Joining
is associative, which makes the encoded parts a monoid; decoding concatenates
up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
LEAF_TOKENS = 16_384
_SEAM = re.compile(r"(?<=\S)(?=\s)")


class Codec:
    """Encoder and decoder for one vocabulary, given as the content of a rank file."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.leaf_chars = leaf_chars
        self.encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.bytes_of = {rank: token for token, rank in vocabulary.items()}
        self.name_of = {rank: str(rank) for rank in self.bytes_of}

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if len(text) <= self.leaf_chars:
            return self.encoder.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        reach, start, end = 64, None, None
        while start is None or end is None:
            low, high = max(0, middle - reach), min(len(text), middle + reach)
            if start is None:
                # One character before the window decides whether a seam lies at its first place.
                seams = [m.start() for m in _SEAM.finditer(text, low, middle)]
                start = seams[-1] if seams else 0 if low == 0 else None
            if end is None:
                seam = _SEAM.search(text, middle + 1, high)
                end = seam.start() if seam else len(text) if high == len(text) else None
            reach *= 2
        keep = self._tokens_within(reversed(left), len(text[start:middle].encode()))
        drop = self._tokens_within(right, len(text[middle:end].encode()))
        return left[:len(left) - keep] + self.encoder.encode_ordinary(text[start:end]) + right[drop:]

    def _tokens_within(self, ids, size: int) -> int:
        """How many tokens make up ``size`` bytes."""
        count = 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.bytes_of[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def encode_texts(docs: DataFrame, ranks_path: str, keep_ids: bool = True) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), with a decoding check.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked
    for, ``ids``. The first hash is over the decimal ids joined by one space,
    the second over the bytes that the ids decode to. A null text is empty.
    ``ranks_path`` names a rank file (base64 token and rank per line) that the
    driver can read; its content (under 1 MB for 50,000 tokens) is broadcast.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = tool.encode(text.as_py() or "")
                names = " ".join(map(tool.name_of.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(names.encode()).hexdigest(),
                             hashlib.sha256(tool.decode(ids)).hexdigest()) + (np.array(ids, np.int32),) * keep_ids)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:4 + keep_ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))], names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)
