"""Token totals of a corpus for every context limit.

Documents are encoded once and counted by their exact length in tokens. Everything else
follows from that histogram: sums over its upper end give, for any limit, how many documents
are longer, how many tokens are kept when texts are truncated, and the quantiles of length.
"""

from __future__ import annotations

import base64
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-pair vocabularies of this family split a text before merging bytes."""

PIECE = 100_000
"""Longer texts are encoded in pieces of about this many characters, cut before a space."""


LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}")
"""Runs of white space that are encoded without the split pattern, which would exhaust the stack on them."""


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


def _pieces(text: str) -> list[str]:
    """The text cut where it has a letter, then one space, then a letter: there a new word begins anyway."""
    pieces, at = [], 0
    while len(text) - at > PIECE:
        cut = at + PIECE
        while cut < len(text) - 1 and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1].isalpha()):
            cut += 1
        if cut >= len(text) - 1:
            break
        pieces.append(text[at:cut])
        at = cut
    return [*pieces, text[at:]]


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Exact number of tokens of a text of any length.

    The split pattern takes a run of white space as one piece, but for its last character if more
    text follows.
    """
    count, at = 0, 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += sum(len(encoding.encode_ordinary(p)) for p in _pieces(text[at : run.start()]))
        count += len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return count + sum(len(encoding.encode_ordinary(p)) for p in _pieces(text[at:]))


def with_token_count(docs: DataFrame, vocabulary: dict[bytes, int], text_column: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` without its text but with the text's exact number of tokens; a null text has none.

    The vocabulary has a fixed size and is sent to every task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = docs.drop(name)
    position = rest.columns.index(text_column)
    schema = rest.drop(text_column).withColumn(name, F.lit(0).cast("long")).schema

    def count(batches: Batches) -> Batches:
        encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            tokens = [count_tokens(encoding, text.as_py() or "") for text in batch.column(position)]
            columns = [c for i, c in enumerate(batch.columns) if i != position]
            yield pa.record_batch([*columns, pa.array(tokens, pa.int64())], schema.names)

    return rest.mapInArrow(count, schema)


def length_table(counted: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row for each length that occurs, with the answers for a context limit of that length.

    Columns: n_tokens, documents (of exactly that length), longer (documents above it),
    tokens_within (tokens of documents up to it), tokens_truncated (tokens kept when every
    document is cut to it) and quantile (share of documents up to it). A limit between two
    lengths follows from the row below it: each longer document adds one token per step.

    An empty table gives no rows. The last sums run over lengths, not documents, so one task
    handles them for a corpus of any size.
    """
    lengths = counted.groupBy(F.col(tokens).alias("n_tokens")).agg(F.count(F.lit(1)).alias("documents"))
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    above = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = lengths.withColumns({
        "longer": F.coalesce(F.sum("documents").over(above), F.lit(0)),
        "tokens_within": F.sum(F.col("documents") * F.col("n_tokens")).over(upto),
        "_upto": F.sum("documents").over(upto),
    })
    return sums.select(
        "n_tokens", "documents", "longer", "tokens_within",
        (F.col("tokens_within") + F.col("longer") * F.col("n_tokens")).alias("tokens_truncated"),
        (F.col("_upto") / (F.col("_upto") + F.col("longer"))).alias("quantile"),
    )


def token_lengths(spark: SparkSession, docs: DataFrame, vocabulary_path: str, text_column: str = "text") -> DataFrame:
    """``length_table`` of a table of texts, encoded with the vocabulary in a file the driver can read."""
    return length_table(with_token_count(docs.select(text_column), read_vocabulary(vocabulary_path), text_column))
