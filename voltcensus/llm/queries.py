"""Ready-made corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcensus.llm.fill_in_middle import fill_in_middle, restore
from voltcensus.llm.language_id import identify, train_models
from voltcensus.llm.lm_scoring import score_texts
from voltcensus.llm.mixing import mix_sources
from voltcensus.llm.near_duplicates import near_duplicates
from voltcensus.llm.nearest_vectors import nearest
from voltcensus.llm.quality_rules import judge, learn_ratios
from voltcensus.llm.segmentation import decode, encode
from voltcensus.llm.sharding import assign_shards, number_slots
from voltcensus.llm.similar_vectors import similar_vectors
from voltcensus.llm.subwords import Vocabulary, load_vocabulary
from voltcensus.llm.tables import materialized, table, with_summary
from voltcensus.llm.token_counts import count_tokens
from voltcensus.llm.vector_codes import learn_codes


def piece_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 32,000-piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by models trained on three quarters of them.

    The quarter with ``held_out`` is never learned from, so its predictions
    measure the models' accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs, train_models(docs.filter("not held_out")), keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, trusting those that are labelled as good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ratios = learn_ratios(docs, table(spark, folder, "labels").filter("quality = 1"))
    order = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    return judge(docs, ratios, ["doc_id"]).select("doc_id", *order)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85%, each named by the document to keep."""
    return near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one by inner product."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled encodings of every document, each with the checksum of the text decoded from it."""
    vocabulary = piece_vocabulary()
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary, "doc_id")
    restored = decode(encoded.withColumn("pieces", F.col("ids")), vocabulary)
    checksum = F.crc32(F.col("text").cast("binary")).alias("decoded_crc32")
    return restored.select("doc_id", "sample", F.col("pieces").alias("ids"), "log_prob", "log_inclusion", checksum)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy longest-match tokens every document has."""
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), piece_vocabulary())


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document by models trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), piece_vocabulary(), ["doc_id", "held_out"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 16, its place in it and its shard once there are 17."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = number_slots(assign_shards(docs, "doc_id", 16), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its cuts, and checksums of it and of the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight bytes, what it loses and what all of its label lose together."""
    coded, codebooks = learn_codes(table(spark, folder, "embeddings"), ["vec_id", "label"])
    of_label = materialized(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_summary(coded, of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, each named by the one to keep."""
    return similar_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
