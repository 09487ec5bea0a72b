"""Turn a table of raw documents into packed training sequences.

Each stage takes what the stage before it kept and returns documents with the
same columns, apart from the last one, which returns the packed pieces. Between
stages the documents are stored in the shared work folder, so a lost executor
never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import packing, passages, quality, secret_scan, simhash
from civicpulse.llm.textbatch import free_name
from civicpulse.llm.vocabulary import share_vocabulary
from civicpulse.session import materialize, read_parquet


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the column n_chars, where there is one, in line with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, read_parquet(spark, data_dir, "labels", ["doc_id", "quality"]))
    score = free_name(docs, "score")
    return quality.score_texts(docs, model, name=score).where(F.col(score) >= quality.ACCEPTED_SCORE).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of every document but the first that holds them."""
    return with_length(passages.remove_repeated_passages(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return with_length(secret_scan.redact_texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, share_vocabulary(spark, "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
