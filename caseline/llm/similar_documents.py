"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

An exact join by set relations, in four steps:

1. *Equal sets* are found by a digest of the set and answered once, through the document with
   the smallest id.
2. *Index lists.* Shingles are put in one order for all sets, rare ones first. Two sets of
   similarity ``t`` must share one of their first ``size - ceil(t * size) + 1`` shingles, so
   only those are indexed. Each list of the index is sorted by the shingle's position in its
   set and cut into blocks. A shingle at positions i and j leaves at least i + j shingles that
   only one of two sets holds, so blocks that lie too deep for one another are skipped whole,
   and so are blocks whose sets are all known to belong together.
3. *Answers from similar sets.* Within the opened blocks a set is linked to the group of the
   first similar set found and takes over that set's links; it is not compared with the rest
   of the group. What is left are pairs between groups.
4. *Exact check.* The proposed pairs are compared by their full sets. Steps 3 and 4 repeat
   with the groups so far and without the pairs that failed, until no pair is proposed.

Position, size and a bit pattern of each set (parities of hashed shingles, whose difference is
never larger than the sets' own) rule pairs out only when they cannot be similar enough, so
no link is lost. Sets are compared by 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.components import connected_components
from caseline.llm.sketches import Batches, merged_sketch
from caseline.llm.word_arrays import FOLDED, Words, mix, run_hashes, words_of
from caseline.session import stored

CELL_BITS = 18
FILTER_BITS = 22
BLOCK = 2048
INDEX = "token long, id long, size int, position int, digest long"


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, percent: int = 90
) -> DataFrame:
    """(id_column, n_shingles, component_id) for every row of ``docs``.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A document's set holds
    its distinct runs of ``shingle`` words; a shorter text is one run. Two documents are
    linked when 100 * |intersection| >= percent * |union|, and component_id is the smallest id
    reached over links, the document's own included.

    Null texts and texts without words have an empty set and are linked with nothing. Rows
    without an id get a null component_id. Rows that repeat an id are one document of the
    graph: their links are joined.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.where("id IS NOT NULL")
    sets = stored(
        texts.mapInArrow(lambda batches: _digests(batches, shingle), "id long, size long, d1 long, d2 long, bits binary")
    )
    first = sets.where("size > 0 AND id IS NOT NULL").groupBy("size", "d1", "d2").agg(F.min("id").alias("same"))
    links = sets.join(first, ["size", "d1", "d2"]).select(F.col("id").alias("a"), F.col("same").alias("b"))
    links = stored(links.where("a <> b").distinct())

    entries = stored(_without_equal_lists(stored(_index(known, shingle, percent))))
    patterns = sets.where("size > 0").select("id", "bits").dropDuplicates(["id"])
    nothing = docs.sparkSession.createDataFrame([], "a long, b long")
    tested, groups, tries = nothing, None, 1
    while True:
        found = stored(_proposals(entries, patterns, groups, tested, percent, tries))
        proposed = stored(found.select("a", "b").distinct())
        if proposed.isEmpty():
            break
        confirmed = _confirmed(proposed, known, shingle, percent)
        links = stored(links.union(confirmed))
        tested = stored(tested.union(proposed))
        groups = stored(connected_components(links))
        entries, tries = stored(_unsettled(entries, found, groups)), tries * 64
    groups = connected_components(links) if groups is None else groups
    return sets.join(groups, "id", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _shingle_sets(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of the distinct shingles of each text, in order of both."""
    count = np.diff(words.first)
    length = np.minimum(count, shingle)
    runs = np.where(count > 0, count - length + 1, 0)
    text = np.repeat(np.arange(words.texts), runs)
    start = words.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    token = run_hashes(words.hash, start, start + length[text])
    order = np.lexsort((token, text))
    text, token = text[order], token[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (token[1:] != token[:-1])
    return text[new], token[new]


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def _digests(batches: Batches, shingle: int) -> Batches:
    """Per text: size of its set, 128-bit digest, and the parities of its hashed shingles."""
    for batch in batches:
        ids = batch.column(0)
        for words in words_of(batch.column(1), FOLDED):
            text, token = _shingle_sets(words, shingle)
            edges = np.searchsorted(text, np.arange(words.texts + 1))
            size = np.diff(edges)
            d1, d2 = _sums(mix(token + np.uint64(1)), edges), _sums(mix(token ^ np.uint64(0xD1B54A32D192ED03)), edges)
            bits = [_parities(token[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.record_batch(
                [ids.slice(words.row, words.texts), pa.array(size), pa.array(d1.view(np.int64)), pa.array(d2.view(np.int64)),
                 pa.array(bits, pa.binary())],
                ["id", "size", "d1", "d2", "bits"],
            )


def _parities(tokens: np.ndarray) -> bytes:
    """One to two bits for every shingle: whether an odd number of them fell on each.

    The width is a power of two, and the bit comes from the hash's lowest bits, so the halves
    of a wider pattern xor-ed together are the next narrower pattern of the same set.
    """
    width = max(64, 1 << max(0, len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _index(known: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Entries of the index lists that more than one set shares."""

    def count(cells: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in words_of(batch.column(1), FOLDED):
            _, token = _shingle_sets(words, shingle)
            cells += np.bincount((token >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells)).astype(np.uint64)

    cells = merged_sketch(known, lambda: np.zeros(1 << CELL_BITS, np.uint64), count, np.add)
    # Rare shingles add about the same to every cell; what is above that belongs to common ones.
    excess = np.maximum(cells.astype(np.int64) - int(np.median(cells)), 0)
    common = known.sparkSession.sparkContext.broadcast(excess)

    def prefixes(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in words_of(batch.column(1), FOLDED):
                text, token = _shingle_sets(words, shingle)
                edges = np.searchsorted(text, np.arange(words.texts + 1))
                size = np.diff(edges)
                digest = _sums(mix(token + np.uint64(1)), edges)
                order = np.lexsort((token, common.value[(token >> np.uint64(64 - CELL_BITS)).astype(np.int64)], text))
                position = np.arange(len(text)) - edges[:-1][text]
                kept = np.flatnonzero(position < (size - (-(-percent * size // 100)) + 1)[text])
                token, text, position = token[order][kept], text[kept], position[kept]
                # Equal sets of one batch have equal entries; the smallest id stands for them.
                doc = ids[words.row + text]
                order = np.lexsort((doc, digest[text], token))
                repeated = np.zeros(len(order), bool)
                repeated[1:] = (np.diff(token[order]) == 0) & (np.diff(digest[text][order]) == 0)
                kept = order[~repeated]
                text = text[kept]
                yield pa.record_batch(
                    [pa.array(token[kept].view(np.int64)), pa.array(doc[kept]), pa.array(size[text].astype(np.int32)),
                     pa.array(position[kept].astype(np.int32)), pa.array(digest[text].view(np.int64))],
                    ["token", "id", "size", "position", "digest"],
                )

    return (
        known.mapInArrow(prefixes, INDEX)
        .repartition("token")
        .sortWithinPartitions("token", "position", "size", "digest", "id")
        .mapInArrow(lambda batches: _shared(batches, percent), "token long, id long, size int, position int, place int")
    )


def _shared(batches: Batches, percent: int) -> Batches:
    """Drops repeats of equal sets and entries without a possible partner; numbers the entries of each list."""
    held, token, place = None, None, 0

    def entries(rows: pa.RecordBatch, last_token: int | None, last_place: int):
        tokens = rows.column(0).to_numpy()
        start = np.r_[True, tokens[1:] != tokens[:-1]]
        since = np.arange(len(tokens)) - np.maximum.accumulate(np.where(start, np.arange(len(tokens)), 0))
        if tokens[0] == last_token:
            since[: int(np.argmax(start[1:])) + 1 if start[1:].any() else len(tokens)] += last_place + 1
        return since

    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        tokens, digests = batch.column(0).to_numpy(), batch.column(4).to_numpy()
        new = np.r_[True, (tokens[1:] != tokens[:-1]) | (digests[1:] != digests[:-1])]
        batch = batch.filter(pa.array(new))
        # The last entry waits: the next batch may begin with its repeat or with its list's second set.
        held, batch = batch.slice(batch.num_rows - 1), batch.slice(0, batch.num_rows - 1)
        if batch.num_rows:
            places = entries(batch, token, place)
            tokens = batch.column(0).to_numpy()
            follows = np.r_[tokens[1:] == tokens[:-1], held.column(0)[0].as_py() == tokens[-1]]
            token, place = int(tokens[-1]), int(places[-1])
            yield _placed(batch, places, ((places > 0) | follows) & _has_partner(batch, percent))
    if held is not None:
        places = entries(held, token, place)
        yield _placed(held, places, places > 0)


def _has_partner(batch: pa.RecordBatch, percent: int, reach: int = 32) -> np.ndarray:
    """Entries that may be similar to another of their list, by position and size.

    Lists are compared up to ``reach`` entries apart; longer ones, and the first and last of
    the batch, which may go on outside it, are kept whole.
    """
    token, size, position = (batch.column(i).to_numpy().astype(np.int64) for i in (0, 2, 3))
    kept = (token == token[0]) | (token == token[-1])
    for apart in range(1, min(reach, len(token) - 1) + 1):
        a, b = slice(None, -apart), slice(apart, None)
        near = token[a] == token[b]
        if not near.any():
            break
        if apart < reach:
            near &= (position[a] + position[b]) * (100 + percent) <= (100 - percent) * (size[a] + size[b])
            near &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
        kept[a] |= near
        kept[b] |= near
    if len(token) > reach:
        kept |= np.isin(token, np.unique(token[reach:][token[reach:] == token[:-reach]]))
    # No partner stands before the first of the list, and none is larger than size / percent.
    first = np.maximum.accumulate(np.where(np.r_[True, token[1:] != token[:-1]], np.arange(len(token)), 0))
    deep = (position + position[first]) * (100 + percent) * percent > (100 - percent) * size * (100 + percent)
    return kept & ~(deep & (token != token[0]))


def _placed(batch: pa.RecordBatch, places: np.ndarray, kept: np.ndarray) -> pa.RecordBatch:
    columns = [*batch.columns[:4], pa.array(places.astype(np.int32))]
    return pa.record_batch(columns, ["token", "id", "size", "position", "place"]).filter(pa.array(kept))


def _without_equal_lists(entries: DataFrame) -> DataFrame:
    """One list of those with the same sets: similar sets share many shingles.

    The first in the order of shingles stays. Only the first shingle that two sets share
    bounds their similarity by its positions.
    """
    lists = entries.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min(F.struct("id", "position")).alias("least"))
    first = lists.groupBy("n", "members", "least.id").agg(F.min(F.struct("least.position", "token")).alias("kept"))
    return entries.join(first.select("kept.token"), "token", "left_semi")


def _unsettled(entries: DataFrame, found: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that may still link two groups.

    A list without a possible pair now has none later, and groups never part again, so a list
    whose sets all belong together is done.
    """
    group = F.coalesce("component", "id")
    several = entries.join(groups, "id", "left").groupBy("token").agg(F.min(group).alias("g1"), F.max(group).alias("g2"))
    several = several.where("g1 <> g2").join(found.select("token").distinct(), "token", "left_semi")
    return entries.join(several.select("token"), "token", "left_semi")


def _proposals(
    entries: DataFrame, patterns: DataFrame, groups: DataFrame | None, tested: DataFrame, percent: int, tries: int
) -> DataFrame:
    """Untested pairs (a < b) of different groups that may be similar, up to ``tries`` for each set and group.

    The wide bit patterns join only the entries of opened blocks.
    """
    if groups is None:
        entries = entries.withColumn("grp", F.col("id"))
    else:
        entries = entries.join(groups.withColumnRenamed("component", "grp"), "id", "left")
        entries = entries.withColumn("grp", F.coalesce("grp", "id"))
    entries = entries.withColumn("block", F.floor(F.col("place") / BLOCK).cast("int"))
    blocks = entries.groupBy("token", "block").agg(
        F.min("position").alias("near"), F.min("size").alias("small"), F.max("size").alias("large"),
        F.min("grp").alias("g1"), F.max("grp").alias("g2"),
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    opened = a.join(b, F.col("a.token") == F.col("b.token")).where(
        f"""a.block <= b.block
        AND NOT (a.g1 = a.g2 AND b.g1 = b.g2 AND a.g1 = b.g1)
        AND (a.near + b.near) * (100L + {percent}) <= (100L - {percent}) * (a.large + b.large)
        AND 100L * a.large >= {percent}L * b.small AND 100L * b.large >= {percent}L * a.small"""
    ).select("a.token", F.col("a.block").alias("x"), F.col("b.block").alias("y"))
    sides = opened.select("token", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    failed = tested.groupBy(F.col("a").alias("id")).agg(F.collect_set("b").alias("failed"))
    return (
        sides.join(entries, ["token", "block"])
        .join(failed, "id", "left")
        .join(patterns, "id")
        .select("token", "x", "y", "block", "position", "size", "id", "grp", "bits", "failed")
        .repartition("token", "x", "y")
        .sortWithinPartitions("token", "x", "y", "block", "position", "size", "id")
        .mapInArrow(lambda batches: _linked_once(batches, percent, tries), "token long, a long, b long")
    )


def _linked_once(batches: Batches, percent: int, tries: int) -> Batches:
    """For each opened pair of blocks, pairs that would join its groups into as few as possible."""
    for opened in _opened(batches):
        pairs = _joining_pairs(opened, percent, tries)
        if pairs:
            token = opened.column(0).slice(0, 1).take(pa.array([0] * len(pairs)))
            a, b = (pa.array([side(p) for p in pairs], pa.int64()) for side in (min, max))
            yield pa.record_batch([token, a, b], ["token", "a", "b"])


def _opened(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rows of one (token, x, y) at a time; they are at most two blocks."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        edges = [0, *cuts.tolist()]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(a, b - a)
        held = batch.slice(edges[-1])
    if held is not None:
        yield held


def _joining_pairs(rows: pa.RecordBatch, percent: int, tries: int) -> list[tuple[int, int]]:
    position, size, ids, groups = (rows.column(i).to_numpy().astype(np.int64) for i in (4, 5, 6, 7))
    block = rows.column(3).to_numpy()
    if (groups == groups[0]).all():
        return []
    patterns = _Patterns(rows.column(8))
    seen = [set(x or ()) for x in rows.column(9).to_pylist()]
    two_blocks = block[0] != block[-1]
    pairs = []
    for j in range(1, len(ids)):
        before = np.flatnonzero(block != block[j])[:j] if two_blocks else np.arange(j)
        before = before[before < j]
        both = size[before] + size[j]
        near = (groups[before] != groups[j]) & ((position[before] + position[j]) * (100 + percent) <= (100 - percent) * both)
        near &= 100 * np.minimum(size[before], size[j]) >= percent * np.maximum(size[before], size[j])
        before = before[near]
        if not len(before):
            continue
        both = size[before] + size[j]
        before = before[patterns.apart(j, before) * (100 + percent) <= (100 - percent) * both]
        if not len(before):
            continue
        untested = [i for i in before.tolist() if ids[i] not in seen[j] and ids[j] not in seen[i]]
        found: dict[int, list[int]] = {}
        for i in untested:
            found.setdefault(int(groups[i]), []).append(i)
        for group, some in found.items():
            pairs += [(int(ids[i]), int(ids[j])) for i in some[:tries]]
            # Groups count as joined once a pair is proposed: the exact check comes before the next step.
            groups[groups == group] = groups[j]
    return pairs


class _Patterns:
    """Parity patterns of some sets, as one matrix for each width in use."""

    def __init__(self, column: pa.Array):
        raw = column.to_pylist()
        self.width = np.array([len(x) for x in raw])
        self.matrix = {}
        for width in np.unique(self.width).tolist():
            rows = np.zeros((len(raw), width // 8), np.uint64)
            for i in np.flatnonzero(self.width >= width).tolist():
                rows[i] = np.bitwise_xor.reduce(np.frombuffer(raw[i], np.uint64).reshape(-1, width // 8), axis=0)
            self.matrix[width] = rows

    def apart(self, one: int, others: np.ndarray) -> np.ndarray:
        """At most the number of shingles that only one of the two sets has."""
        out = np.zeros(len(others), np.int64)
        least = np.minimum(self.width[others], self.width[one])
        for width in np.unique(least).tolist():
            some, rows = least == width, self.matrix[width]
            out[some] = np.bitwise_count(rows[others[some]] ^ rows[one]).sum(1, dtype=np.int64)
        return out


def _confirmed(pairs: DataFrame, known: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    top = np.uint64(64 - FILTER_BITS)

    def mark(flags: np.ndarray, batch: pa.RecordBatch) -> None:
        flags[(mix(batch.column(0).to_numpy().astype(np.uint64)) >> top).astype(np.int64)] = True

    marked = merged_sketch(wanted, lambda: np.zeros(1 << FILTER_BITS, bool), mark, np.logical_or)
    flags = known.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def full_sets(batches: Batches) -> Batches:
        """Sets of all documents in ``wanted``, and of a few more that the flags let through."""
        for batch in batches:
            at = (mix(batch.column(0).to_numpy().astype(np.uint64)) >> top).astype(np.int64)
            batch = batch.filter(pa.array((flags.value[at >> 3] >> (7 - (at & 7))) & 1 == 1))
            for words in words_of(batch.column(1), FOLDED):
                text, token = _shingle_sets(words, shingle)
                edges = np.searchsorted(text, np.arange(words.texts + 1))
                tokens = [token[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.record_batch([batch.column(0).slice(words.row, words.texts), pa.array(tokens, pa.binary())], ["id", "tokens"])

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    contents = stored(known.mapInArrow(full_sets, "id long, tokens binary").join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    return (
        pairs.join(contents.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a")
        .join(contents.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, "a long, b long")
    )
