"""The corpus operators applied to whole tables of a folder.

Each function takes the session and the folder that holds ``documents``, ``benchmark`` and
``embeddings`` as Parquet, and returns one row per document (or per neighbour, or per length).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseline.llm.contamination import benchmark_hits
from caseline.llm.language import fit_languages, identify_languages
from caseline.llm.licenses import BASE_PHRASES, license_notices
from caseline.llm.mixing import document_sizes, mixed_order, source_targets
from caseline.llm.nearest import nearest_neighbours, usable_vectors
from caseline.llm.ranked_search import build_index, search
from caseline.llm.repeated_passages import remove_repeated_passages
from caseline.llm.secret_scan import PATTERNS, find_secrets, train_tags
from caseline.llm.sharding import shard_by_size
from caseline.llm.similar_documents import similar_groups
from caseline.llm.sketches import bound_batches
from caseline.llm.subword_tokens import read_vocabulary, with_decoded_text, with_token_ids
from caseline.llm.token_counts import token_lengths
from caseline.llm.whitening import fit_whitening, rounded_vectors, whitened
from caseline.session import checkpointed


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn, and the slot where it first comes."""
    sized = document_sizes(_table(spark, tables_dir, "documents"))
    targets = source_targets(sized, weights=(5, 2, 1))
    taken = mixed_order(sized, targets).groupBy("key").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    goals = F.broadcast(targets.select(F.col("source").alias("of"), "source_size", "target"))
    return (
        sized.join(taken, "key", "left")
        .join(goals, F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices per document: counts and places of the base phrases, labels, and a reuse score."""
    found = license_notices(_table(spark, tables_dir, "documents"))
    base = F.filter("notices", lambda n: n["phrase"].isin(*BASE_PHRASES))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "expressions",
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes; documents with equal texts stay together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = checkpointed(_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("key")))
    return shard_by_size(docs, F.col("key"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages; contaminated from a twentieth of its words on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, _table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated():
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector id."""
    vectors = checkpointed(usable_vectors(_table(spark, tables_dir, "embeddings")))
    found = nearest_neighbours(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(docs.where("NOT held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("similarity").alias("score"), "rejected")


def context_lengths(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Documents, tokens and truncated tokens for every context limit.

    ``tokenizers`` is the folder with the vocabulary file, by default what the environment
    variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_lengths(spark, _table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on three-word shingles."""
    return similar_groups(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = find_secrets(docs, train_tags(docs, "doc_id", "text"))

    def spans(rows):
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(spans(of(*PATTERNS)), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that are left once 50-word passages of earlier documents are taken out."""
    kept = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests.

    ``tokenizers`` is the folder with the definition file, by default what the environment
    variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = with_token_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return with_decoded_text(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions of largest variance, each scaled to variance one."""
    rounded = rounded_vectors(_table(spark, tables_dir, "embeddings"))
    model = fit_whitening(rounded, components=4)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return whitened(rounded, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best by its words."""
    found = search(build_index(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "benchmark"), k=50)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
