"""The corpus pipeline: from raw documents to sampled token ids for training.

Each stage gets the documents that the one before it returned, written as
Parquet and read again, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltcensus.llm.language_id import identify, train_models
from voltcensus.llm.mixing import mix_sources, number_copies, repeated
from voltcensus.llm.near_duplicates import drop_near_duplicates
from voltcensus.llm.quality_rules import keep_good, learn_ratios
from voltcensus.llm.queries import piece_vocabulary
from voltcensus.llm.segmentation import encode
from voltcensus.llm.tables import table
from voltcensus.session import new_location


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, trusting those labelled as good."""
    trusted = table(spark, sf_dir, "labels").filter("quality = 1")
    return keep_good(docs, learn_ratios(docs, trusted))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the labelled languages."""
    return identify(docs, train_models(docs)).filter("accepted").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80% or more."""
    return drop_near_duplicates(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source's documents as often as its share of the mix asks, repeats as rows of their own."""
    return repeated(mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled encodings of every row; repeats of a document get samples of their own."""
    return encode(number_copies(docs), piece_vocabulary(), ["doc_id", "copy"])


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_languages),
    ("near-duplicate removal", keep_distinct),
    ("source mixing", mix),
    ("subword encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over all documents in ``sf_dir``; every stage's output stays in the shared folder."""
    folder = new_location(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
