"""One (spark, folder of tables) function per operator, over whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpoint.llm.curves import nearest_along_curves
from parcelpoint.llm.decontamination import benchmark_overlaps
from parcelpoint.llm.infilling import fill_in_middle, original_text
from parcelpoint.llm.labels import labelled_texts, remainder
from parcelpoint.llm.language import predict_languages, train_languages
from parcelpoint.llm.near_join import near_duplicates
from parcelpoint.llm.neighbours import nearest_vectors
from parcelpoint.llm.packing import pack_documents
from parcelpoint.llm.perplexity import score_texts, train_bigrams
from parcelpoint.llm.quality import score_quality, train_quality
from parcelpoint.llm.resampling import importance_ranks
from parcelpoint.llm.secrets import find_secrets
from parcelpoint.llm.sharding import shard_documents
from parcelpoint.llm.tables import read
from parcelpoint.llm.toxicity import score_toxicity, train_toxicity

#: Labelled texts drawn for each label to fit a classifier, and their greatest length.
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 50_000


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return near_duplicates(read(spark, folder, "documents"), words=4, percent=85)


def _judged(spark: SparkSession, folder: str, label: str, train, score, least: float) -> DataFrame:
    """Score all documents with a model fitted without every fifth one."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    sample = labelled_texts(documents, labels.where(remainder("doc_id", 5) != 0), label, SAMPLE_ROWS, SAMPLE_CHARS)
    return score(documents, train(sample)).select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by compression with good and bad examples."""
    return _judged(spark, folder, "quality", train_quality, score_quality, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a factorization machine."""
    return _judged(spark, folder, "toxic", train_toxicity, score_toxicity, 0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without every fourth one."""
    documents = read(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = train_languages(documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards of near-equal bytes, copies together."""
    dealt = shard_documents(read(spark, folder, "documents"), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings nearest to every twentieth one by cosine distance, among all others."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"), k=10)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a bigram model counted without every seventh one."""
    documents = read(spark, folder, "documents")
    held_out = remainder("doc_id", 7) == 2
    model = train_bigrams(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item or quote a part of it."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, with their surroundings."""
    return find_secrets(read(spark, folder, "documents"))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return importance_ranks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=25)


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for fill-in-middle training, with checksums of the result and of the text rebuilt from it."""
    cut = fill_in_middle(read(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_by_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings of largest inner product with every twentieth one, among all others."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_along_curves(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
