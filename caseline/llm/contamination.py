"""Documents that contain passages of benchmark texts.

Every window of ``length`` consecutive words of a benchmark text is searched in the documents
(a shorter text is one window). The search is Wu and Manber's for many patterns, with words as
its letters: a table tells, for the last two words under the cursor, how far the cursor may
move without passing a window's end; where it may not move, the windows ending in these two
words are looked up and compared word by word. The cursors of all texts of a task's slice
move together, as arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches
from caseline.llm.word_arrays import ALPHANUMERIC, Words, run_hashes, words_of


class WindowSearch:
    """Windows of one length, ready for searching. ``windows`` has a row of word hashes for each."""

    BITS = 18

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        ends = self._blocks(windows[:, -self.block :].ravel(), np.arange(len(windows)) * self.block)
        order = np.argsort(ends, kind="stable")
        self.windows, self.items, self.ends = windows[order], items[order], ends[order]
        self.shift = np.full(1 << self.BITS, self.length - self.block + 1, np.uint8)
        for back in range(self.length - self.block, -1, -1):
            at = self.length - self.block - back
            blocks = self._blocks(windows[:, at : at + self.block].ravel(), np.arange(len(windows)) * self.block)
            self.shift[self._cell(blocks)] = back

    def _blocks(self, words: np.ndarray, start: np.ndarray) -> np.ndarray:
        if self.block == 1:
            return words[start]
        return words[start] * np.uint64(0x9E3779B97F4A7C15) ^ (words[start + 1] >> np.uint64(1))

    def _cell(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - self.BITS)).astype(np.int64)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, index of the window) of every occurrence within one text."""
        at, stop = words.first[:-1] + self.length - self.block, words.first[1:] - self.block
        open_ = at <= stop
        at, stop = at[open_], stop[open_]
        found_at, found = [], []
        while len(at):
            blocks = self._blocks(words.hash, at)
            shift = self.shift[self._cell(blocks)]
            here = np.flatnonzero(shift == 0)
            if len(here):
                first, last = (np.searchsorted(self.ends, blocks[here], side) for side in ("left", "right"))
                n = last - first
                start = np.repeat(at[here] - (self.length - self.block), n)
                window = np.repeat(first, n) + np.arange(len(start)) - np.repeat(np.cumsum(n) - n, n)
                for word in range(self.length):
                    same = words.hash[start + word] == self.windows[window, word]
                    start, window = start[same], window[same]
                    if not len(start):
                        break
                found_at.append(start)
                found.append(window)
            at = at + np.maximum(shift, 1)
            open_ = at <= stop
            at, stop = at[open_], stop[open_]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found_at), np.concatenate(found)


def window_searches(ids: list, texts: list, length: int) -> list[WindowSearch]:
    """One search for the windows of full length, and one for each length of shorter texts."""
    by_length: dict[int, list] = {}
    for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC):
        for k in range(words.texts):
            own = words.hash[words.first[k] : words.first[k + 1]]
            if len(own):
                windows = np.lib.stride_tricks.sliding_window_view(own, min(length, len(own)))
                by_length.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), words.row + k)))
    return [WindowSearch(*map(np.concatenate, zip(*parts, strict=True))) for parts in by_length.values()]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    length: int = 13,
    part_bytes: int = 32_000_000,
) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items.

    Columns: all of ``docs``, then n_words, n_hit (words inside an occurrence of a window) and
    items (ids of the benchmark texts with an occurring window, as strings, distinct and
    sorted as strings). Words are runs of ASCII letters and digits and of all other
    non-ASCII characters, A-Z lower-cased.

    Null texts have no words. Benchmark rows with a null or wordless text have no window;
    those with a null id still hit words but are not listed. Repeated benchmark rows count
    once. Columns of ``docs`` named like the new ones are replaced.

    The benchmark's texts are sent to every task, ``part_bytes`` of them at a time; a larger
    benchmark takes several passes over the documents, whose hits are then joined.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string"), F.col("text")).where("text IS NOT NULL").distinct()
    new = ["n_words", "n_hit", "items"]
    kept = docs.drop(*new)
    position = kept.columns.index(text_column)
    state = "hit"
    while state in kept.columns:
        state += "_"
    out = kept.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
                            "items": F.array().cast("array<string>"), state: F.lit(None).cast("binary")})
    for part in _parts(items, part_bytes):
        searches = spark.sparkContext.broadcast(part)
        out = out.mapInArrow(lambda batches, s=searches: _search(batches, position, s.value, length), out.schema)
    return out.drop(state)


def _parts(items: DataFrame, part_bytes: int):
    """(ids, texts) of the benchmark in parts of bounded size; one empty part if it has no text."""
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        if size + len(text) > part_bytes and texts:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    yield ids, texts


def _search(batches: Batches, position: int, part: tuple[list, list], length: int) -> Batches:
    """Adds the hits of one part of the benchmark to those found so far."""
    ids, searches = part[0], window_searches(*part, length)
    for batch in batches:
        n_words, n_hit, items, hits = [], [], [], []
        before = batch.num_columns - 4
        known_items, known_hits = batch.column(before + 2), batch.column(before + 3)
        for words in words_of(batch.column(position), ALPHANUMERIC):
            edge = np.zeros(len(words.hash) + 1, np.int64)
            text_of, pairs = words.of_text(), set()
            for search in searches:
                start, window = search.occurrences(words)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + search.length, -1)
                pairs.update(zip(text_of[start].tolist(), search.items[window].tolist(), strict=True))
            hit = np.cumsum(edge)[:-1] > 0
            found: dict[int, set] = {}
            for text, item in pairs:
                found.setdefault(text, set()).add(ids[item])
            for k in range(words.texts):
                own, row = hit[words.first[k] : words.first[k + 1]], words.row + k
                if known_hits[row].is_valid:
                    own = own | np.unpackbits(np.frombuffer(known_hits[row].as_buffer(), np.uint8), count=len(own)).astype(bool)
                n = int(np.count_nonzero(own))
                n_words.append(len(own))
                n_hit.append(n)
                items.append(sorted((found.get(k, set()) | set(known_items[row].as_py())) - {None}) if n else [])
                hits.append(np.packbits(own).tobytes() if n else None)
        columns = [*batch.columns[:before], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                   pa.array(items, pa.list_(pa.string())), pa.array(hits, pa.binary())]
        yield pa.record_batch(columns, batch.schema.names)
