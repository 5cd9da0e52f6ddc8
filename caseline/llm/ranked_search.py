"""Ranked word search over whole texts, exact to the last place.

A document's score for a query adds up, over the query's different terms, the term's weight
times an impact that rises with how often the document has the term (tf) and falls with the
document's length. Length counts only through a whole number m, so documents of equal m form a
stratum in which a tf has one impact. The index holds strata: the ids of their documents, and
for each term the documents that have it, largest tf first.

The largest tf of each term bounds what any document of a stratum can score. A search visits
the strata of a task from the highest bound down and leaves out queries that a stratum can't
improve. Terms are compared as text, and scores are whole numbers, so results don't depend on
how the documents are spread over tasks.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches, merged_sketch
from caseline.llm.word_arrays import NOT_ALPHANUMERIC, byte_slices, ranges, word_strings
from caseline.session import stored

TERM_BYTES = np.arange(256, dtype=np.int16)
TERM_BYTES[65:91] += 32
TERM_BYTES[list(NOT_ALPHANUMERIC)] = -1
"""Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

NO_ID = np.iinfo(np.int64).max
"""Stands for a null id, which so comes last among equal scores."""

STRATUM_DOCUMENTS = 256
"""Larger strata are stored in several rows."""

QUERY_TERMS = 20_000
"""Queries are searched together as long as they have about this many terms in all."""


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored index of a table of texts with integer ids.

    Columns: m, ids (of the row's documents), terms, and by posting: term (its place in
    ``terms``), tf and document (its place in ``ids``). Null texts and texts without terms are
    left out and count nowhere.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID))).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Batches) -> Batches:
        for batch in batches:
            sizes = [np.diff(word_strings(data, offsets, TERM_BYTES)[1]) for _, data, offsets in byte_slices(batch.column(0))]
            yield pa.record_batch([[sum(np.count_nonzero(n) for n in sizes)], [sum(int(n.sum()) for n in sizes)]], ["documents", "terms"])

    documents, terms = texts.select("text").mapInArrow(count, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Batches) -> Batches:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(1), size=8_000_000):
                ids = batch.column(0).slice(row, len(offsets) - 1).to_numpy()
                yield _strata(ids, *word_strings(data, offsets, TERM_BYTES), documents, terms)

    return stored(texts.mapInArrow(
        index, "m long, ids array<long>, terms array<string>, term array<int>, tf array<int>, document array<int>"))


def _strata(ids: np.ndarray, words: pa.Array, first: np.ndarray, documents: int, terms: int) -> pa.RecordBatch:
    """Index rows for a slice of texts."""
    coded, sizes = words.dictionary_encode(), np.diff(first)
    m = 50 + 50 * sizes * documents // max(terms, 1)
    order = np.lexsort((ids, m))
    order = order[sizes[order] > 0]
    runs = np.flatnonzero(np.diff(m[order], prepend=0))
    opens = ranges(np.zeros_like(runs), np.diff(runs, append=len(order))) % STRATUM_DOCUMENTS == 0
    stratum, opens = np.cumsum(opens) - 1, np.flatnonzero(opens)

    position = np.zeros(len(ids), np.int64)
    position[order] = np.arange(len(order))
    kinds = max(len(coded.dictionary), 1)
    pairs, tf = np.unique(np.repeat(position, sizes) * kinds + coded.indices.to_numpy(), return_counts=True)
    document, term = np.divmod(pairs, kinds)
    by_term = np.lexsort((-tf, term, stratum[document]))
    document, term, tf = document[by_term], term[by_term], tf[by_term]
    new = np.diff(stratum[document] * kinds + term, prepend=-1) != 0
    upto = np.searchsorted(stratum[document], np.arange(len(opens) + 1))  # postings before each stratum
    terms_upto = np.concatenate([[0], np.cumsum(new)])[upto]

    def lists(ends: np.ndarray, values) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def numbers(values: np.ndarray) -> pa.Array:
        return lists(upto, pa.array(values, pa.int32()))

    names = coded.dictionary.take(pa.array(term[new])).cast(pa.large_string()).cast(pa.string())
    return pa.record_batch([
        pa.array(m[order][opens]), lists(np.append(opens, len(order)), pa.array(ids[order])), lists(terms_upto, names),
        numbers(np.cumsum(new) - 1 - terms_upto[stratum[document]]), numbers(tf), numbers(document - opens[stratum[document]]),
    ], ["m", "ids", "terms", "term", "tf", "document"])


def search(index: DataFrame, queries: DataFrame, k: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents of highest score above 0 for each query.

    Equal scores rank by smaller id, null ids last. Texts that share a query id are one query; null
    texts have no terms. A group of queries of bounded size is sent to every task at a time.
    """
    lowered = F.translate(text_column, string.ascii_uppercase, string.ascii_lowercase)
    found = F.explode(F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), F.lit(0))))
    terms = stored(queries.select(F.col(id_column).alias("query_id"), found.alias("term")).distinct())
    groups = math.ceil(terms.count() / QUERY_TERMS)
    documents = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    results = terms.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).where("false")
    for group in range(groups):
        some = terms.where(F.pmod(F.xxhash64("query_id"), F.lit(groups)) == group)
        found = _search_group(index, documents, some, k)
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        results = results.union(stored(ranked.select("query_id", "rank", "id", "score")))
    return results


def _search_group(index: DataFrame, documents: int, terms: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): for each query, the best ``k`` documents of every task and so the best of all."""
    spark = index.sparkSession
    pairs = [(r.query_id, r.term) for r in terms.collect()]
    query_ids, names = list(dict.fromkeys(q for q, _ in pairs)), list(dict.fromkeys(t for _, t in pairs))
    numbered = spark.createDataFrame(list(enumerate(query_ids)), f"query int, query_id {terms.schema['query_id'].dataType.simpleString()}")
    known = pa.array(names, pa.string())

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        postings = _Postings(batch, known)
        total += np.bincount(postings.term, minlength=len(total))

    df = merged_sketch(index.select("terms", "term"), lambda: np.zeros(len(names), np.int64), count, np.add)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for t, n in zip(names, df)}
    row, column = {q: i for i, q in enumerate(query_ids)}, {t: i for i, t in enumerate(names)}
    weights = np.zeros((len(names), len(query_ids)))
    for q, t in pairs:
        weights[column[t], row[q]] = weight[t]
    # An impact is below a million. Sums beyond what a double holds exactly are formed in integers.
    if weights.sum(0).max(initial=0) * 10**6 >= 2**53:
        weights = weights.astype(np.int64)
    shared = spark.sparkContext.broadcast(weights)

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        """The best documents of each task, if they score at least ``least`` for their query."""

        def visit(batches: Batches) -> Batches:
            kept = _Best(k, least)
            for batch in batches:
                _visit_strata(batch, _Postings(batch, known), shared.value, kept)
            kept.prune()
            yield pa.record_batch([pa.array(kept.query, pa.int32()), kept.id, kept.score], ["query", "id", "score"])

        return rows.mapInArrow(visit, "query int, id long, score long")

    # The k-th best score in a small part of the index is a lower bound for the k-th best of all.
    ranks = Window.partitionBy("query").orderBy(F.desc("score"))
    part = best(index.where(F.pmod(F.xxhash64("ids"), F.lit(32)) == 0), np.ones(len(query_ids), np.int64))
    least = np.ones(len(query_ids), np.int64)
    for r in part.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") == k).collect():
        least[r.query] = r.score
    return best(index, least).join(F.broadcast(numbered), "query").select("query_id", F.nullif("id", F.lit(int(NO_ID))).alias("id"), "score")


class _Postings:
    """The postings of known terms in a batch of index rows."""

    def __init__(self, batch: pa.RecordBatch, known: pa.Array):
        terms, term = batch.column("terms"), batch.column("term")
        number = pc.index_in(terms.flatten(), value_set=known).fill_null(-1).to_numpy().astype(np.int64)
        counts = np.diff(term.offsets.to_numpy())
        place = term.flatten().to_numpy() + np.repeat(terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py(), counts)
        self.used = number[place] >= 0
        """Which of the batch's postings they are."""
        self.term = number[place][self.used]
        self.row = np.repeat(np.arange(batch.num_rows), counts)[self.used]


class _Best:
    """The best scores of each query so far, and the score a document needs to join them."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self._full = 2 * k * len(least)

    def add(self, query: np.ndarray, id_: np.ndarray, score: np.ndarray) -> None:
        self.query, self.id = np.concatenate([self.query, query]), np.concatenate([self.id, id_])
        self.score = np.concatenate([self.score, score])
        if len(self.query) >= self._full:
            self.prune()

    def prune(self) -> None:
        order = np.lexsort((self.id, -self.score, self.query))
        query = self.query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.query, self.id, self.score = self.query[order], self.id[order], self.score[order]
        last = rank == self.k - 1
        self.least[self.query[last]] = np.maximum(self.least[self.query[last]], self.score[last])


def _visit_strata(batch: pa.RecordBatch, postings: _Postings, weights: np.ndarray, best: _Best, rows: int = 100) -> None:
    """Adds what the strata of a batch hold to ``best``, at most ``rows`` of them at a time."""
    m, ids = batch.column("m").to_numpy(), batch.column("ids")
    first = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    ids = ids.flatten().to_numpy()
    tf = batch.column("tf").flatten().to_numpy()[postings.used].astype(np.int64)
    impact = 10**9 * tf // (1000 * tf + 20 * m[postings.row])
    document = batch.column("document").flatten().to_numpy()[postings.used] + first[postings.row]
    upto = np.searchsorted(postings.row, np.arange(len(m) + 1))
    for start in range(0, len(m), rows):
        some = slice(upto[start], upto[min(start + rows, len(m))])
        highest = np.zeros((min(rows, len(m) - start), len(weights)), weights.dtype)
        np.maximum.at(highest, (postings.row[some] - start, postings.term[some]), impact[some])
        bounds = highest @ weights
        order = np.argsort(-bounds.max(1, initial=0), kind="stable")
        # A few strata at a time, so that scores found in the first ones save work in the others.
        for visited in np.array_split(order, -(-len(order) // 10)):
            queries = np.flatnonzero((bounds[visited] >= best.least).any(0))
            if not len(queries):
                continue
            own = ranges(upto[start + visited], upto[start + visited + 1] - upto[start + visited])
            documents = ranges(first[start + visited], first[start + visited + 1] - first[start + visited])
            place = np.zeros(len(ids), np.int64)
            place[documents] = np.arange(len(documents))
            impacts = np.zeros((len(documents), len(weights)), weights.dtype)
            impacts[place[document[own]], postings.term[own]] = impact[own]
            scores = (impacts @ weights[:, queries]).astype(np.int64)
            at, query = np.nonzero(scores >= best.least[queries])
            best.add(queries[query], ids[documents[at]], scores[at, query])
