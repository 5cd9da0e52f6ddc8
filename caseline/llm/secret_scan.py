"""Secrets in documents: fixed patterns, and a sequence model for what they miss.

The patterns find assignments to telling names, access keys and long hexadecimal strings. A
linear-chain conditional random field then tags the tokens of every line as outside, begin or
inside of a secret, from the token's shape, the words around it and how code-like the file is.
It is trained on a bounded sample of documents, labelled by the patterns, and decoded by
Viterbi's algorithm for all lines of a task's slice together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches
from caseline.llm.word_arrays import Words, byte_values, words_of

PATTERNS = {
    "assign": re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}
"""Shortest secret of each kind, in characters."""
NAMES = ("passw", "secret", "token", "api")
TAGGED = "tagged"

OUTSIDE, BEGIN, INSIDE = range(3)
_TOKEN = byte_values(bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in "+/_.=-"), fold_case=True)
_DIGIT, _LOWER, _UPPER = (np.array([low <= b <= high for b in range(256)]) for low, high in ((48, 57), (97, 122), (65, 90)))
SIZES = (64, 8, 256, 256, 64, 8)
"""Values of each feature: shape, changes between letters and digits, last two words, next shape, file."""
_FROM = np.cumsum([0, *SIZES])


def pattern_matches(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) of all pattern matches, by start and kind."""
    found = []
    lower = text.lower()
    for kind, pattern in PATTERNS.items():
        if (kind == "assign" and not any(x in lower for x in NAMES)) or (kind == "access" and "AKIA" not in text):
            continue
        for m in pattern.finditer(text):
            secret = m.start(2) if kind == "assign" else m.start()
            if m.end() - secret >= LEAST[kind]:
                found.append((kind, m.start(), m.end(), secret))
    kinds = list(PATTERNS)
    return sorted(found, key=lambda m: (m[1], kinds.index(m[0])))


def token_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(features, first token of each line): for each token the rows of the weight table that apply."""
    data, a, b = words.data, words.start, words.end

    def count(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])

    digits, lowers, uppers, lines = (count(x) for x in (_DIGIT[data], _LOWER[data], _UPPER[data], data == 10))
    changes = count(np.concatenate([[False], _DIGIT[data[1:]] != _DIGIT[data[:-1]]])) if len(data) else np.zeros(1, np.int32)
    length = b - a
    mix = (digits[b] > digits[a]) * 4 + (lowers[b] > lowers[a]) * 2 + (uppers[b] > uppers[a])
    shape = np.searchsorted([4, 8, 12, 16, 24, 32, 48], length, "right") * 8 + mix
    change = np.minimum(7, (changes[b] - changes[np.minimum(a + 1, b)]))
    text = words.of_text()
    new = np.ones(len(a), bool)
    new[1:] = (text[1:] != text[:-1]) | (lines[a[1:]] > lines[b[:-1]])
    word = (words.hash >> np.uint64(56)).astype(np.int64) if len(a) else np.zeros(0, np.int64)
    one, two, after = (np.zeros(len(a), np.int64) for _ in range(3))
    one[1:], two[2:], after[:-1] = word[:-1], word[:-2], shape[1:]
    size = np.maximum(1, np.diff(words.offsets))
    code = 1 - (lowers + uppers)[words.offsets[1:]] / size + (lowers + uppers)[words.offsets[:-1]] / size
    file = np.minimum(7, np.maximum(0, code * 16)).astype(np.int64)[text]
    return np.stack([shape, change, one, two, after, file], 1) + _FROM[:-1], np.flatnonzero(new)


@dataclass
class TagModel:
    """Weights of a linear-chain conditional random field over the three tags."""

    features: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.features[features].sum(1)

    def tags(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely tags of each line's tokens (Viterbi), all lines step by step together."""
        score = self.scores(features)
        tags = np.zeros(len(score), np.int8)
        length = np.diff(np.append(first, len(score)))
        # Where no token gains by another tag, whatever its neighbours, a line is outside throughout.
        gain = 2 * np.abs(self.moves).max() * 2 + score[:, 1:].max(1, initial=-np.inf) - score[:, 0]
        some = np.add.reduceat(gain > 0, first) > 0 if len(first) else np.zeros(0, bool)
        first, length = first[some], length[some]
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        if not len(first):
            return tags
        back = np.zeros((len(score), 3), np.int8)
        best = score[first] + self.moves[OUTSIDE]
        last = best.copy()
        for step in range(1, int(length[0])):
            n = int(np.searchsorted(-length, -step, "left"))
            paths = best[:n, :, None] + self.moves
            back[first[:n] + step] = paths.argmax(1)
            best = paths.max(1) + score[first[:n] + step]
            last[:n] = best
        tag = last.argmax(1)
        for step in range(int(length[0]) - 1, -1, -1):
            n = int(np.searchsorted(-length, -step, "left"))
            tags[first[:n] + step] = tag[:n]
            tag[:n] = back[first[:n] + step, tag[:n]]
        return tags


def fit_tags(features: np.ndarray, tags: np.ndarray, mask: np.ndarray, steps: int = 80, rate: float = 0.2, decay: float = 1e-3) -> TagModel:
    """Maximum likelihood with a penalty, by gradient steps. Arrays have a row for each sequence, padded to one length."""
    weights, moves = np.zeros((_FROM[-1], 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -8.0
    n, length = tags.shape
    used, rows = mask[..., None], np.arange(n)
    truth = np.eye(3)[tags] * used
    before = np.concatenate([np.zeros((n, 1), int), tags[:, :-1]], 1)
    seen = np.zeros((3, 3))
    np.add.at(seen, (before[mask], tags[mask]), 1)
    speed = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        score = weights[features].sum(2) * used
        ahead = np.zeros((n, length, 3))
        ahead[:, 0] = score[:, 0] + moves[OUTSIDE]
        for t in range(1, length):
            ahead[:, t] = np.where(used[:, t], _total(ahead[:, t - 1, :, None] + moves, 1) + score[:, t], ahead[:, t - 1])
        behind = np.zeros((n, length, 3))
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.where(used[:, t + 1], _total(moves + (score[:, t + 1] + behind[:, t + 1])[:, None], 2), behind[:, t + 1])
        whole = _total(ahead[rows, -1], 1)
        odds = np.exp(ahead + behind - whole[:, None, None]) * used
        expected = np.zeros((3, 3))
        expected[OUTSIDE] += odds[:, 0].sum(0)
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + moves + (score[:, t] + behind[:, t])[:, None] - whole[:, None, None]
            expected += (np.exp(np.minimum(pair, 0)) * used[:, t, :, None]).sum(0)
        slope = np.zeros_like(weights)
        np.add.at(slope, features[mask], (truth - odds)[mask][:, None])
        for value, gradient, size in ((weights, slope / n, speed[0]), (moves, (seen - expected) / n, speed[1])):
            gradient = gradient - decay * value
            size += gradient**2
            value += rate * gradient / np.sqrt(size)
    return TagModel(weights, moves)


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis)) + most.squeeze(axis)


def train_tags(docs: DataFrame, id_column: str, text_column: str, sample: int = 20_000, sequences: int = 2000, length: int = 32) -> TagModel | None:
    """A model of what the patterns find; None if no document holds a secret.

    Lines are cut to sequences of ``length`` tokens. Those with a secret are drawn from all
    documents, however rare they are; those without from about ``sample`` documents, chosen by a
    hash of their id. At most ``sequences`` of each reach the driver, where the model is fitted.
    """
    n = max(1, docs.count())
    part = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(min(1.0, sample / n) * (1 << 30))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for words in words_of(batch.column(0), _TOKEN):
                if not len(words.start):
                    continue
                features, first = token_features(words)
                tags = np.zeros(len(features), np.int8)
                for k in range(words.texts):
                    base, raw = words.offsets[k], batch.column(0)[words.row + k].as_py() or ""
                    for _, _, end, secret in pattern_matches(raw):
                        a, b = (base + len(raw[:x].encode()) for x in (secret, end))
                        inside = np.flatnonzero((words.start[words.first[k] : words.first[k + 1]] < b)
                                                & (words.end[words.first[k] : words.first[k + 1]] > a)) + words.first[k]
                        tags[inside] = INSIDE
                        tags[inside[:1]] = BEGIN
                ends = np.append(first[1:], len(features))
                starts = [s for a, b in zip(first.tolist(), ends.tolist(), strict=True) for s in range(a, b, length)]
                stops = [min(s + length, b) for a, b in zip(first.tolist(), ends.tolist(), strict=True) for s in range(a, b, length)]
                secret = [bool(tags[a:b].any()) for a, b in zip(starts, stops, strict=True)]
                chosen = [i for i, s in enumerate(secret) if s or i % 50 == 0]
                yield pa.record_batch(
                    [pa.array([secret[i] for i in chosen]), pa.array([features[starts[i] : stops[i]].astype(np.int16).tobytes() for i in chosen], pa.binary()),
                     pa.array([tags[starts[i] : stops[i]].tobytes() for i in chosen], pa.binary())],
                    ["secret", "features", "tags"])

    def cut_matching(batches: Batches) -> Batches:
        return cut(b.filter(pa.array([bool(pattern_matches(x.as_py() or "")) for x in b.column(0)], pa.bool_())) for b in batches)

    rows = []
    for source, cutter, side in ((docs, cut_matching, F.col("secret")), (docs.where(part), cut, ~F.col("secret"))):
        pieces = source.select(F.col(text_column)).mapInArrow(cutter, "secret boolean, features binary, tags binary")
        rows += pieces.where(side).orderBy(F.xxhash64("features"), "features", "tags").limit(sequences).collect()
    if not any(r.secret for r in rows):
        return None
    features = np.zeros((len(rows), length, len(SIZES)), np.int64) + _FROM[:-1]
    tags, mask = np.zeros((len(rows), length), np.int64), np.zeros((len(rows), length), bool)
    for i, r in enumerate(rows):
        n = len(r.tags)
        features[i, :n], tags[i, :n], mask[i, :n] = np.frombuffer(r.features, np.int16).reshape(n, -1), np.frombuffer(r.tags, np.int8), True
    return fit_tags(features, tags, mask)


def find_secrets(docs: DataFrame, model: TagModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, secrets) for every document: kind, start and end of each secret found.

    Offsets count characters, the end is exclusive, and secrets come by start, then kind.
    Matches of the patterns are always kept; ``tagged`` secrets of the model are added where
    they overlap none. Null texts count as empty. Without a model only the patterns are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_column].dataType.simpleString()
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            found = [[m[:3] for m in pattern_matches(text.as_py() or "")] for text in batch.column(1)]
            for words in words_of(batch.column(1), _TOKEN, 1_000_000) if shared.value else ():
                if not len(words.start):
                    continue
                tags = shared.value.tags(*token_features(words))
                text = words.of_text()
                for at in np.flatnonzero(tags == BEGIN).tolist():
                    stop = at + 1
                    while stop < len(tags) and tags[stop] == INSIDE and text[stop] == text[at]:
                        stop += 1
                    own = words.data[words.offsets[text[at]] : words.end[stop - 1]]
                    end = int(np.count_nonzero((own & 0xC0) != 0x80))
                    start = end - int(np.count_nonzero((own[words.start[at] - words.offsets[text[at]] :] & 0xC0) != 0x80))
                    known = found[words.row + text[at]]
                    if all(end <= a or start >= b for _, a, b in known):
                        known.append((TAGGED, start, end))
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(x, key=lambda m: (m[1], [*PATTERNS, TAGGED].index(m[0])))] for x in found]
            yield pa.record_batch([batch.column(0), pa.array(rows, struct)], [batch.schema.names[0], "secrets"])

    return docs.select(id_column, text_column).mapInArrow(
        scan, f"`{id_column}` {kind}, secrets array<struct<kind: string, start: long, end: long>>")
