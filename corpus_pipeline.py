"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns their columns unchanged, but
for texts from which repeated passages were cut. The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsleuth.llm import packing, quality_classifier, simhash, suffix_dedup, toxicity
from cardsleuth.llm.common import table, tokenizer_file
from cardsleuth.session import stored_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to reach the grade of well-written text."""
    ratings = quality_classifier.ratings_from(table(spark, sf_dir, "labels"))
    return quality_classifier.keep_graded(docs, quality_classifier.train(docs, ratings))


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be toxic."""
    labels = toxicity.categories_from(table(spark, sf_dir, "labels"))
    return toxicity.drop_category(docs, toxicity.train(docs, labels, ["poor", "toxic"]), "toxic")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows that repeat an id are the same document, so they stay or go together. Documents without an id stay.
    """
    others = simhash.near_duplicates(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier documents, and count the characters anew where a column has them."""
    left = suffix_dedup.drop_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, each to all that the one before it kept."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
