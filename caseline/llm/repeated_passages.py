"""Removal of passages that an earlier document already holds.

A window is ``length`` consecutive words of one document. A word goes when it lies in a
window whose word sequence also starts in a document with a smaller id. Nearly every window
of a corpus occurs once, so two passes are made:

1. Every window is filed under its anchor, the smallest hash among its short word runs.
   Equal windows have equal anchors, and neighbouring windows mostly share one. Tasks count
   the documents of each anchor in a count-min sketch, and the sketches are merged. They may
   count too many but never too few.
2. Windows whose anchor is estimated to occur in one document only cannot be repeated and
   stay out. The others are grouped exactly, by anchor and window hash (128 bits together),
   and compared with the first document of their group.

Hot passages: a task settles passages that repeat among its own batch of documents before
the shuffle, so each batch sends a shared passage once. Windows under an anchor of 255 or
more documents are grouped one by one instead of by anchor, so that no group has to be held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches, CountMin, merged_sketch, saturating_sum
from caseline.llm.word_arrays import PLAIN, Words, mix, run_hashes, words_of

HOT = 255


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, sketch_bits: int = 24
) -> DataFrame:
    """``docs`` with passages that a smaller id holds taken out.

    Columns: id_column, n_words, n_removed, kept_text (the words left, joined by one space).
    Words are runs of anything but ASCII white space. Every row of ``docs`` gives one row.

    Null and empty texts have no words and give an empty kept_text. Texts below ``length``
    words have no window and stay whole. A row without an id is neither compared nor cut.
    Rows that repeat an id count as the same document, so they don't remove each other; each is
    cut by its own text, which a digest tells apart.
    ``sketch_bits`` sets the sketch's size (2 ** (sketch_bits + 1) bytes in each task): a
    larger one lets fewer unrepeated windows through to the second pass.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    known = texts.where("id IS NOT NULL")
    sketch = CountMin(sketch_bits)

    def count(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        ids = batch.column(0).to_numpy()
        for words in words_of(batch.column(1), PLAIN):
            start, _, anchor = _windows(words, length)
            if len(start):
                doc = ids[words.row + words.of_text()[start]].astype(np.uint64)
                _, once = np.unique(mix(anchor + mix(doc)), return_index=True)
                sketch.add(counts, anchor[once])

    counts = docs.sparkSession.sparkContext.broadcast(merged_sketch(known.select("id", "text"), sketch.empty, count, saturating_sum))

    def passages(batches: Batches) -> Batches:
        for batch in batches:
            yield from _open_and_settled(batch, length, lambda keys: sketch.estimate(counts.value, keys))

    repeated = (
        known.mapInArrow(passages, "anchor long, id long, start int, n int, keys binary, digest long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id")
        .mapInArrow(_later_occurrences, "id long, digest long, start int, n int")
        .groupBy("id", "digest")
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            yield _without_runs(batch, length)

    return (
        texts.join(repeated, ["id", "digest"], "left")
        .select("id", F.col("text").cast("binary").alias("text"), "runs.start", "runs.n")
        .mapInArrow(cut, f"`{id_column}` long, n_words long, n_removed long, kept_text string")
    )


def _windows(words: Words, length: int, anchor_words: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of a slice."""
    n = len(words.hash) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none.astype(np.uint64)
    gram = min(anchor_words, length)
    at = np.arange(len(words.hash) - gram + 1)
    least = run_hashes(words.hash, at, at + gram)
    span, width = length - gram + 1, 1
    while 2 * width <= span:  # least hash of the next 2, 4, 8 ... runs
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width : span - width + n])
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    start = np.flatnonzero(np.arange(n) + length <= last)
    return start, run_hashes(words.hash, start, start + length), least[start]


def _open_and_settled(batch: pa.RecordBatch, length: int, estimate) -> Iterator[pa.RecordBatch]:
    """Runs of windows under one anchor that may be repeated.

    A run that also stands in a smaller document of this batch is settled: it has no keys.
    Of the others, ``keys`` has the window hashes.
    """
    ids, digests = batch.column(0).to_numpy(), batch.column(2).to_numpy()
    parts = []
    for words in words_of(batch.column(1), PLAIN):
        start, key, anchor = _windows(words, length)
        seen = estimate(anchor)
        some = seen > 1
        start, key, anchor, hot = start[some], key[some], anchor[some], seen[some] >= HOT
        text = words.of_text()[start]
        anchor = np.where(hot, mix(anchor ^ key), anchor)
        opens = np.ones(len(start), bool)
        opens[1:] = (np.diff(start) != 1) | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(opens)
        size = np.diff(np.append(first, len(start)))
        parts.append((anchor[first], ids[words.row + text[first]], start[first] - words.first[text[first]], size,
                      run_hashes(key, first, first + size), digests[words.row + text[first]], key))
    if not parts:
        return
    anchor, doc, start, size, content, digest, key = map(np.concatenate, zip(*parts, strict=True))
    if not len(anchor):
        return
    order = np.lexsort((doc, content, anchor))
    same = np.zeros(len(order), bool)
    same[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    least = doc[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    settled = np.zeros(len(order), bool)
    settled[order] = doc[order] > least
    raw, ends = key.tobytes(), np.cumsum(size) * 8
    keys = [raw[e - 8 * n : e] for e, n in zip(ends[~settled].tolist(), size[~settled].tolist(), strict=True)]
    yield from _passages(anchor[~settled], doc[~settled], digest[~settled], start[~settled], size[~settled], keys)
    doc, digest, start, size = doc[settled], digest[settled], start[settled], size[settled]
    if len(doc):
        follows = (doc[1:] == doc[:-1]) & (digest[1:] == digest[:-1]) & (start[1:] == start[:-1] + size[:-1])
        first = np.flatnonzero(np.r_[True, ~follows])
        doc, digest, start, size = doc[first], digest[first], start[first], np.add.reduceat(size, first)
        yield from _passages(mix(doc.astype(np.uint64) + start.astype(np.uint64)), doc, digest, start, size, [None] * len(doc))


def _passages(
    anchor: np.ndarray, doc: np.ndarray, digest: np.ndarray, start: np.ndarray, n: np.ndarray, keys: list
) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(keys), 20_000):
        b = a + 20_000
        yield pa.record_batch(
            [pa.array(anchor[a:b].view(np.int64)), pa.array(doc[a:b]), pa.array(start[a:b].astype(np.int32)),
             pa.array(n[a:b].astype(np.int32)), pa.array(keys[a:b], pa.binary()), pa.array(digest[a:b])],
            ["anchor", "id", "start", "n", "keys", "digest"],
        )


def _later_occurrences(batches: Batches) -> Batches:
    """Runs of windows whose group has a smaller document. Rows come by anchor, then id."""
    seen_anchor, seen_keys, seen_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, docs, starts, sizes, digests = (batch.column(i).to_numpy() for i in (0, 1, 2, 3, 5))
        is_open = batch.column(4).is_valid().to_numpy(zero_copy_only=False)
        if not is_open.all():
            yield _runs(docs[~is_open], digests[~is_open], starts[~is_open], sizes[~is_open])
        anchors, docs, starts, sizes, digests = (x[is_open] for x in (anchors, docs, starts, sizes, digests))
        if not len(anchors):
            continue
        key = np.frombuffer(b"".join(batch.column(4).drop_null().to_pylist()), np.uint64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        anchor, doc = anchors[row], docs[row]
        old = len(seen_keys) if seen_anchor == anchors[0] else 0
        if old:  # the last anchor of the batch before goes on
            anchor = np.concatenate([np.full(old, seen_anchor), anchor])
            key, doc = np.concatenate([seen_keys, key]), np.concatenate([seen_docs, doc])
        order = np.lexsort((doc, key, anchor))
        same = np.zeros(len(order), bool)
        same[1:] = (key[order][1:] == key[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
        least = doc[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        hit = np.zeros(len(order), bool)
        hit[order] = doc[order] > least
        keep = order[~same & (anchor[order] == anchors[-1])]
        seen_anchor, seen_keys, seen_docs = anchors[-1], key[keep], doc[keep]
        hit = np.flatnonzero(hit[old:])
        if len(hit):
            opens = np.ones(len(hit), bool)
            opens[1:] = (np.diff(hit) != 1) | (row[hit][1:] != row[hit][:-1])
            first = np.flatnonzero(opens)
            yield _runs(docs[row[hit[first]]], digests[row[hit[first]]], at[hit[first]], np.diff(np.append(first, len(hit))))


def _runs(doc: np.ndarray, digest: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(doc), pa.array(digest), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["id", "digest", "start", "n"]
    )


def _without_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    total, removed, kept = [], [], []
    for text, starts, sizes in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
        words = (text.as_py() or b"").split()
        total.append(len(words))
        if starts.is_valid:
            start, size = (np.asarray(x.values) for x in (starts, sizes))
            edge = np.zeros(len(words) + length, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + size + length - 1, -1)
            words = [w for w, covered in zip(words, np.cumsum(edge)[: len(words)].tolist(), strict=True) if not covered]
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.record_batch(
        [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["id", "n_words", "n_removed", "kept_text"],
    )
