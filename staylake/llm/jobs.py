"""One entry point per corpus operator: ``fn(spark, source_dir) -> DataFrame``.

The folder holds ``documents``, ``labels`` (quality and toxic marks), ``benchmark``
(test items), ``pages`` and ``embeddings`` as Parquet datasets.  Models learn from all documents but
the fifth that ``language.held_out`` names, so that they can be judged on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (decontaminate, fingerprints, importance, language, licenses, lines, packing, secrets, simhash,
                          target_sampling, toxicity, urls, vector_codes)
from staylake.sources.tables import read_table

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def sampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn by importance towards those labelled as good.

    As many are drawn as the labels suggest: the share of good ones among the labelled.
    """
    labels = read_table(spark, source_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return importance.resample(read_table(spark, source_dir, "documents"), labels.where("quality = 1"), share)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that also stand in test items, and the items they come from."""
    found = decontaminate.find_benchmark_text(read_table(spark, source_dir, "documents"),
                                              read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hits")


def _joined_spans(spans: str) -> Column:
    return F.array_join(F.expr(f"transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end))"), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts and places of the fixed patterns' finds, and all places."""
    docs = read_table(spark, source_dir, "documents")
    net = secrets.train_network(secrets.labelled_findings(docs))
    found = secrets.find_secrets(docs, net)
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined_spans("filter(secrets, s -> s.kind <> 'model')"), 256).alias("base_sha256"),
                        _joined_spans("secrets").alias("spans"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in training sequences of at most 4096 tokens; a row per piece, its ids as a checksum."""
    packed = packing.pack_documents(read_table(spark, source_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window_tokens", "step_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they stay to an edited text and to the next one."""
    return fingerprints.fingerprint_edits(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, told from its text."""
    docs = read_table(spark, source_dir, "documents")
    model = language.train_language_model(docs.where(~language.held_out()))
    found = language.identify_language(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict on the URL of each page, by rule or by the character models."""
    judged = urls.judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~language.held_out())
    scored = toxicity.train_toxicity_model(docs, labels).score(docs)
    return scored.select("doc_id", language.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that speak of a licence, and which licence each grants."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash of each document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their likeness to test items, and a rank for the quarter drawn by it."""
    return target_sampling.sample_towards(read_table(spark, source_dir, "documents"),
                                          read_table(spark, source_dir, "benchmark"), percent=25)


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen-byte codes of all usable embeddings, and how much each loses."""
    return vector_codes.compress_vectors(read_table(spark, source_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to later ones, and a checksum of the text that stays."""
    cleaned = lines.drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
