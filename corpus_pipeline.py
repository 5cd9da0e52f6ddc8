"""From raw documents to shards ready for training, in five stages.

Each stage is a function of (spark, docs, tables folder) and returns a DataFrame; all but the
last keep the columns of ``documents``. ``run`` writes each stage's result as Parquet to the
shared work folder and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseline.llm.contamination import benchmark_hits
from caseline.llm.language import fit_languages, identify_languages
from caseline.llm.mixing import document_sizes, mixed_order, source_targets
from caseline.llm.queries import is_contaminated
from caseline.llm.sharding import shard_by_size
from caseline.llm.similar_documents import similar_groups
from caseline.llm.sketches import bound_batches
from caseline.session import stored, work_folder


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those unlike every language learned from the labelled ones."""
    bound_batches(spark)
    found = identify_languages(docs, fit_languages(docs))
    return found.where("NOT rejected").select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies (five words, 0.8).

    Rows that repeat an id are one document: they stay or go together.
    """
    bound_batches(spark)
    groups = similar_groups(docs, shingle=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth is benchmark text."""
    bound_batches(spark)
    hits = benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return hits.where(~is_contaminated()).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents as the mix of sources takes them, and adds their mix_position.

    Documents that the mix cuts, at most a few of each source, are rounded to whole ones. Rows
    are stored with a key of their own, so those that repeat an id or have none count one by one.
    Each repeat has the position where the mix starts the document once more.
    """
    docs = docs.drop("mix_position")
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("doc")))
    sized = document_sizes(keyed, "doc.doc_id", "doc.text", "doc.source", "key")
    pieces = mixed_order(sized, source_targets(sized, weights=(5, 2, 1)))
    starts = F.collect_list(F.when(F.col("first_word") == 0, F.col("position")))  # at most one for each pass over the source
    taken = pieces.groupBy("key").agg(F.sum("n_words").alias("taken"), F.array_sort(starts).alias("starts"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    places = sized.join(taken, "key").where(times > 0).select("key", F.slice("starts", F.lit(1), times).alias("starts"))
    return keyed.join(places, "key").select("doc", F.explode("starts").alias("mix_position")).select("doc.*", "mix_position")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the mix into 16 shards of nearly equal bytes and numbers the documents of each in the order of the mix.

    Documents that come without a mix_position are ordered by a hash of their text.
    """
    bound_batches(spark)
    order = F.col("mix_position") if "mix_position" in docs.columns else F.xxhash64("text")
    return shard_by_size(docs, order, F.octet_length(F.coalesce("text", F.lit(""))) + 1)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("benchmark decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
