"""Raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps, with the
columns of ``documents``; the last returns packed sequences.  Stages are written as
Parquet and read again, so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import decontaminate, packing, secrets, simhash, toxicity
from staylake.session import workspace
from staylake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model does not take for toxic; all of them where labels are too few for a model."""
    model = toxicity.train_toxicity_model(docs, read_table(spark, source_dir, "labels"))
    if model.trees is None:
        return docs
    scored = model.score(docs.withColumn("document", F.struct(*docs.columns)).select("document", "text"))
    return scored.where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their text masked and ``n_chars``, if there is one, brought up to date."""
    clean = secrets.redact_secrets(docs, secrets.train_network(secrets.labelled_findings(docs)))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences with the token ids of all documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the ``documents`` of a folder through all stages."""
    docs, root = read_table(spark, source_dir, "documents"), workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
