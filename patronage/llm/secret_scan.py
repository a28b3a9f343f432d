"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that finds further ones.

The field tags tokens as beginning, inside or outside of a secret. Its
features are the shapes of the token and of its neighbours (length, digits,
case, symbols; a few telling words and signs have shapes of their own) and how
much of the file is code-like. It is trained on texts whose secrets the
patterns find, with random credentials of other forms put in their place, and
decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SAMPLE_DOCS = 500
EXAMPLES = 1500
CONTEXT_TOKENS = 7
MIN_LENGTH = 6
OUT, BEGIN, IN = 0, 1, 2

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

_TOKEN = re.compile(r"[^\s\"'=:,;()<>\[\]{}|]+|[^\s]")
_TELLING = {word: 512 + i for i, word in enumerate(
    ("=", ":", '"', "'", "password", "passwd", "secret", "token", "key", "apikey", "api_key", "bearer",
     "authorization", "credential", "credentials", "auth", "access", "private"))}
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHAPES = 512 + len(_TELLING)
FILES = 6
OFFSETS = (-3, -2, -1, 0, 1, 2)


class Field(NamedTuple):
    """Weights by (neighbour, shape, tag), (file class, tag) and (tag, next tag)."""
    shapes: np.ndarray
    files: np.ndarray
    moves: np.ndarray


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Secrets that the patterns find: start, kind and end, in order."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _shape(token: str) -> int:
    """Shape number of a token."""
    if len(token) <= 13 and (known := _TELLING.get(token.lower())):
        return known
    plain = token.encode("ascii", "replace")  # one byte per character

    def count(characters: bytes) -> int:
        return len(plain) - len(plain.translate(None, characters))

    digits, upper, lower = count(b"0123456789"), count(_UPPER), count(_UPPER.lower())
    length = bisect_right((4, 8, 12, 16, 20, 28, 40), len(token))
    share = 0 if not digits else 1 + (digits * 8 > len(token)) + (digits * 4 > 3 * len(token))
    case = 2 * (upper > 1) + (lower > 0)
    rest = len(token) - digits - upper - lower
    signs = count(b"+/_.-=~") if rest else 0
    symbols = 0 if not rest else 1 if rest == signs and rest * 4 <= len(token) else 2 + (signs < rest)
    return ((length * 4 + share) * 4 + case) * 4 + symbols


class _Shapes(dict):
    """Shapes of the tokens seen so far; forgets them when there are many."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = self[token] = _shape(token)
        return shape


def _file_class(shapes: np.ndarray) -> int:
    """Class of a text by its share of telling words and signs."""
    return bisect_left((0.002, 0.01, 0.05, 0.15, 0.3), np.count_nonzero(shapes >= 512) / max(1, len(shapes)))


def _emissions(field: Field, shapes: np.ndarray, file: int) -> np.ndarray:
    """Score of each tag at each token, transitions excepted."""
    score = np.tile(field.files[file], (len(shapes), 1))
    for k, offset in enumerate(OFFSETS):
        low, high = max(0, -offset), len(shapes) - max(0, offset)
        if low < high:
            score[low:high] += field.shapes[k].take(shapes[low + offset:high + offset], axis=0)
    return score


def decode(field: Field, score: np.ndarray) -> np.ndarray:
    """Best tag sequence for the given scores.

    Changing one tag alters at most two transitions. A token whose score for
    "outside" leads by more than those can give is outside in every best
    sequence, so the chain falls apart there and Viterbi's recursion runs
    over the stretches between.
    """
    moves = field.moves
    gain = float((moves.max(axis=0) - moves.min(axis=0)).max() + (moves.max(axis=1) - moves.min(axis=1)).max())
    tags = np.zeros(len(score), np.int8)
    open_ = np.flatnonzero(score[:, OUT] - np.maximum(score[:, BEGIN], score[:, IN]) <= gain)
    if not len(open_):
        return tags
    for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
        best = score[run[0]] + (moves[OUT] if run[0] else 0)
        back = []
        for i in run[1:]:
            through = best[:, None] + moves
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + score[i]
        tag = int((best + (moves[:, OUT] if run[-1] + 1 < len(score) else 0)).argmax())
        for i, choice in zip(run[::-1], [*back[::-1], None]):
            tags[i] = tag
            tag = int(choice[tag]) if choice is not None else tag
    return tags


def tagged_spans(field: Field, shapes_of: dict, text: str) -> list[tuple[int, int]]:
    """Secrets that the field finds: start and end."""
    tokens = _TOKEN.findall(text)
    if not tokens:
        return []
    shapes = np.fromiter(map(shapes_of.__getitem__, tokens), np.int32, len(tokens))
    tags = decode(field, _emissions(field, shapes, _file_class(shapes)))
    if not tags.any():
        return []
    places = [m.span() for m in _TOKEN.finditer(text)]
    spans: list[tuple[int, int]] = []
    for i in np.flatnonzero(tags):
        if tags[i] == IN and spans and spans[-1][1] == places[i][0]:
            spans[-1] = (spans[-1][0], places[i][1])
        else:
            spans.append(places[i])
    return [x for x in spans if x[1] - x[0] >= MIN_LENGTH]


def _made_up(rng: np.random.Generator) -> str:
    """A random credential of one of several forms."""
    def letters(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), int(rng.integers(low, high))))

    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    form = int(rng.integers(6))
    if form == 0:
        return letters(lower, 2, 5) + "_" + letters(upper + lower + digits * 2, 24, 44)
    if form == 1:
        return letters(upper + digits, 16, 32)
    if form == 2:
        return letters("abcdef" + digits, 18, 64)
    if form == 3:
        return "-".join(letters(lower + digits * 2, 8, 20) for _ in range(3))
    if form == 4:
        return letters(upper + lower + digits * 2 + "#!%$@*", 8, 16)
    return letters(upper + lower + digits * 2 + "+/", 28, 64)


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, examples: int = EXAMPLES, seed: int = 11) -> Field:
    """Fit a field on at most ``sample_docs`` texts with a pattern secret and as many others.

    The texts are those with the smallest hash of their id, and are read
    whole. About ``examples`` times, the stretch around one of all their
    secrets, each as likely as the others, is learned with a random credential
    in its place and with or without the word that announces it; of the other
    texts, ordinary stretches are learned.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text <> ''")
    # The first two letters are looked at alone, as few places in a text have them.
    likely = F.col("text").rlike(r"(?i)(?=[pstaPSTA][aeopkAEOPK])(?:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}")
    rows = [row for part in (texts.where(likely), texts)
            for row in part.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    if not rows:
        return Field(np.zeros((len(OFFSETS), SHAPES, 3)), np.tile([9.0, 0, 0], (FILES, 1)), np.zeros((3, 3)))
    ids = docs.sparkSession.createDataFrame(rows, "doc_id long").distinct()
    # Twice sample_docs rows at most; Spark would read all texts once more to sort them.
    sample = sorted(texts.join(F.broadcast(ids), "doc_id").collect(), key=lambda row: (row.doc_id, row.text))
    rng = np.random.default_rng(seed)
    learned: list[tuple[np.ndarray, np.ndarray, int]] = []
    found = [pattern_spans(row.text) for row in sample]
    variants = examples / max(1, sum(map(len, found)))
    known = _Shapes()
    for row, spans in zip(sample, found):
        text = row.text
        file = _file_class(np.array([known[x] for x in _TOKEN.findall(text)]))
        for start, kind, end in spans:
            value = _ASSIGN.match(text, start).start(2) if kind == 0 else start
            for _ in range(int(variants + rng.random())):
                before = text[:value if rng.random() < 0.5 else start]
                secret = text[value:end] if rng.random() < 0.2 else _made_up(rng)
                learned.append((*_stretch(before, secret, text[end:]), file))
        for place in rng.integers(0, len(text), 2):
            if not any(start - 300 < place < end + 300 for start, _, end in spans):
                learned.append((*_stretch(text[:place], "", text[place:]), file))
    shapes, tags, files = zip(*learned) if learned else ([], [], [])
    return _fit(np.array(shapes).reshape(-1, 2 * CONTEXT_TOKENS + 6), np.array(tags).reshape(-1, 2 * CONTEXT_TOKENS),
                np.array(files, int))


def _stretch(before: str, secret: str, after: str) -> tuple[np.ndarray, np.ndarray]:
    """Token shapes and tags around a secret (-1: beyond the text)."""
    left = _TOKEN.findall(before[-400:])[-CONTEXT_TOKENS - 3:]
    middle = _TOKEN.findall(secret)
    right = _TOKEN.findall(after[:400])
    shapes = np.full(2 * CONTEXT_TOKENS + 6, -1)
    tokens = [*left, *middle, *right]
    first = CONTEXT_TOKENS + 3 - len(left)
    tokens = tokens[:len(shapes) - first]
    shapes[first:first + len(tokens)] = [_shape(x) for x in tokens]
    tags = np.zeros(2 * CONTEXT_TOKENS, np.int64)
    tags[CONTEXT_TOKENS:CONTEXT_TOKENS + len(middle)] = IN
    tags[CONTEXT_TOKENS:CONTEXT_TOKENS + min(1, len(middle))] = BEGIN
    return shapes, tags


def _fit(shapes: np.ndarray, tags: np.ndarray, files: np.ndarray, steps: int = 100) -> Field:
    """Maximum likelihood with a Gaussian prior, by gradient steps over forward and backward sums."""
    count, width = len(tags), tags.shape[1]
    views = [np.where(shapes[:, 3 + o:3 + o + width] < 0, SHAPES, shapes[:, 3 + o:3 + o + width]) for o in OFFSETS]
    # A shape's weight is its own part plus those of its length, digits, case and symbols.
    parts = np.zeros((SHAPES + 1, 20))
    plain = np.arange(512)
    for column in (plain >> 6, 8 + (plain >> 4) % 4, 12 + (plain >> 2) % 4, 16 + plain % 4):
        parts[plain, column] = 1
    sizes = [(len(OFFSETS), SHAPES + 1, 3), (FILES, 3), (3, 3), (len(OFFSETS), 20, 3)]
    weights = [np.zeros(s) for s in sizes]
    first, second = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    for step in range(1, steps + 1):
        shape_w, file_w, move_w = weights[0] + parts @ weights[3], *weights[1:3]
        score = sum(shape_w[k][view] for k, view in enumerate(views)) + file_w[files][:, None, :]
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, width):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move_w, axis=1) + score[:, t]
        for t in range(width - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(move_w + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        rest = truth - np.exp(ahead + behind - total[:, None, None])
        joint = np.exp(ahead[:, :-1, :, None] + move_w + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slopes = [np.zeros(s) for s in sizes]
        for k, view in enumerate(views):
            for tag in range(3):
                slopes[0][k, :, tag] = np.bincount(view.ravel(), rest[:, :, tag].ravel(), SHAPES + 1)
        np.add.at(slopes[1], files, rest.sum(axis=1))
        slopes[2] = pairs - joint.sum(axis=(0, 1))
        slopes[3] = parts.T @ slopes[0]
        for w, m, v, slope in zip(weights, first, second, slopes):
            slope = slope / max(1, count) - 1e-4 * w
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            w += 0.15 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Field((weights[0] + parts @ weights[3])[:, :SHAPES], weights[1], weights[2])


def scan(docs: DataFrame, field: Field) -> DataFrame:
    """All secrets of each whole text of ``docs`` (doc_id, text).

    Returns ``doc_id`` and ``spans``, an array of (kind, start, end) in order
    of start and then of kind: the patterns' ``assign``, ``access`` and
    ``hex``, and ``tagged`` for what only the field finds. Places count
    characters, the end excluded. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shapes = shared.value, _Shapes()
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = pattern_spans(text)
                more = [(a, 3, b) for a, b in tagged_spans(model, shapes, text)
                        if not any(a < end and start < b for start, _, end in base)]
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(base + more)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
