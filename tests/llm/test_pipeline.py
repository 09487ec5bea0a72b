"""The corpus pipeline and each of its stages on odd rows, no rows and clashing column names."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import quality
from civicpulse.session import materialize
from tests.llm.conftest import ODD

PASSAGE = " ".join(f"shared{i % 37}word{i}" for i in range(80))


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory):
    """Documents made up for the test: odd ones, near copies, a shared passage and an invented credential."""
    texts = [*ODD, *((i, " ".join(f"w{i * j % 211}" for j in range(1, 120))) for i in range(100, 140)),
             (200, f"first {PASSAGE} one"), (201, f"second text {PASSAGE} two"), (202, "the password = hunter2hunter2 is made up")]
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "s", len(t or ""), 7, "x", "y") for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _id int, _hash string, spans string")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1 if i % 4 else 0, 0) for i in range(100, 140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns and 0 < out.count() <= docs.count()
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_the_pipeline_packs_what_the_stages_keep(spark, folder, monkeypatch):
    monkeypatch.setattr(quality, "ACCEPTED_SCORE", 0.0)
    packed = materialize(corpus_pipeline.run(spark, folder))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert {1, 6, 7, 8, 200, 201, 202} <= kept and 2 not in kept  # 2 is a copy of 1
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert docs.count() > len(kept)


def test_decisions_of_the_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).where("doc_id >= 200").collect()}
    assert cut[200]["text"] == f"first {PASSAGE} one" and len(cut[201]["text"]) < len(PASSAGE) / 2 and cut[201]["n_chars"] == len(cut[201]["text"])
    clean = corpus_pipeline.redact_secrets(spark, docs, folder).where("doc_id = 202").first()
    assert "hunter2" not in clean["text"]
