"""Importance resampling: draw the documents that look most like a target collection.

Two generative models count hashed words and word pairs, one in target texts and one
in all raw texts.  A document's weight is the logarithm of how much likelier the
target model makes it.  Adding Gumbel noise and taking the largest sums draws a sample
without replacement in proportion to the weights.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.text import LOWER, chunks, encoded, keyed_texts, restore_key
from staylake.session import checkpoint_root

BUCKETS = 1 << 14
FILTER_BITS = 1 << 24
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
# White space and control characters are 0, punctuation is 2, the rest belongs to words.
KINDS = np.array([0 if c <= 32 else 2 if chr(c) in string.punctuation else 1 for c in range(256)], dtype=np.uint8)


def ngram_buckets(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash bucket of each word and each pair of adjacent words.

    A run of punctuation counts as a word, and A-Z are lower-cased.  All words are hashed together: a word's hash is a difference of running sums of
    its bytes times powers of an odd number, modulo 2^64.
    """
    lines = [encoded(t).translate(LOWER) + b" " for t in texts]
    data = np.frombuffer(b"".join(lines), dtype=np.uint8)
    kinds = np.concatenate([[0], KINDS[data], [0]])
    turns = kinds[1:] != kinds[:-1]
    starts, ends = np.flatnonzero(turns & (kinds[1:] > 0)), np.flatnonzero(turns & (kinds[:-1] > 0))
    power = np.full(len(data) + 1, BASE, dtype=np.uint64)
    power[:1] = 1
    power = np.cumprod(power)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[:-1])])
    inverse = np.full(len(data) + 1, UNBASE, dtype=np.uint64)
    inverse[:1] = 1
    words = (sums[ends] - sums[starts]) * np.cumprod(inverse)[starts]
    owner = np.searchsorted(np.cumsum([len(x) for x in lines]), starts, side="right")
    same = owner[1:] == owner[:-1]
    pairs = (words[:-1] * BASE + words[1:])[same]
    grams = np.concatenate([words, pairs])
    grams ^= grams >> np.uint64(32)
    grams *= BASE
    return np.concatenate([owner, owner[1:][same]]), ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def count_grams(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                sums += np.bincount(ngram_buckets(list(part["text"]), buckets)[1], minlength=buckets)
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"bucket": used, "n": sums[used]})

    rows = (texts.select("text").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    sums = np.zeros(buckets, np.int64)
    sums[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return sums


def possible_keys(keys: DataFrame) -> Callable[[Column], Column]:
    """A quick test whether a text may be among ``keys``; it never misses one.

    Hashes are marked in a bitmap of 2 MB, whatever the number of keys.  The more there
    are, the more others pass.
    """
    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1

    marked = place(F.col("key"))
    rows = (keys.groupBy(F.bitmap_bucket_number(marked).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(marked)).alias("bits")).collect())
    marks = {r["bucket"] - 1: bytes(r["bits"]) for r in rows}
    size = 32768 // 8
    bitmap = np.frombuffer(b"".join(marks.get(i, bytes(size)) for i in range(FILTER_BITS // 8 // size)), dtype=np.uint8)

    @F.pandas_udf("boolean")
    def marks_place(places: pd.Series) -> pd.Series:
        at = places.to_numpy(dtype=np.int64) - 1
        return pd.Series((bitmap[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda key: marks_place(F.coalesce(place(key), F.lit(1)))


def train_models(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 buckets: int = BUCKETS) -> np.ndarray:
    """The log ratio of target and raw probability of each bucket.

    The raw model counts all documents, the target model all those in ``target_ids``.
    Only texts that may be targets are shuffled to meet the ids.
    """
    targets = target_ids.select(F.col(id_column).cast("string").alias("key")).dropna().distinct()
    texts = keyed_texts(docs, id_column, text_column)
    wanted = texts.where(possible_keys(targets)(F.col("key"))).join(targets.hint("merge"), "key", "left_semi")
    counts = np.stack([count_grams(wanted, buckets), count_grams(texts, buckets)]) + 1.0
    target, raw = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - raw


def importance_weights(docs: DataFrame, log_ratio: np.ndarray, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``(id, log_weight)``: the summed log ratio of a text's words and pairs; 0 for texts without words."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "text", 1 << 20):
                owner, grams = ngram_buckets(list(part["text"]), len(log_ratio))
                weights = np.bincount(owner, weights=log_ratio[grams], minlength=len(part))
                yield pd.DataFrame({"key": part["key"], "log_weight": weights})

    found = keyed_texts(docs, id_column, text_column).mapInPandas(weigh, "key string, log_weight double")
    return restore_key(found, docs, id_column)


def gumbel_top(weights: DataFrame, share: float, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """The rows with the largest ``log_weight`` plus Gumbel noise: ``share`` of them all, exactly.

    Noise comes from a hash of the id, so a rerun draws the same rows; null ids draw
    alike, and ties go by id.  Rows are sorted into ranges, whole ranges are taken
    from the top, and only the range in which the sample ends is ranked.
    """
    checkpoint_root(weights.sparkSession)
    even = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    noisy = weights.withColumn("priority", F.col("log_weight") - F.log(-F.log(even))).checkpoint()
    order = [F.desc("priority"), F.asc(id_column)]
    ranges = noisy.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = sorted((r["range"], r["count"]) for r in ranges.groupBy("range").count().collect())
    left = round(share * sum(n for _, n in sizes))
    for last, size in sizes:
        if left <= size:
            rank = F.row_number().over(Window.partitionBy("range").orderBy(*order))
            ended = ranges.where(F.col("range") == last).withColumn("rank", rank).where(F.col("rank") <= left)
            return ranges.where(F.col("range") < last).union(ended.drop("rank")).drop("range")
        left -= size
    return ranges.drop("range")


def resample(docs: DataFrame, target_ids: DataFrame, share: float, id_column: str = "doc_id",
             text_column: str = "text", seed: int = 0) -> DataFrame:
    """``(id, log_weight, priority)`` of the ``share`` of ``docs`` drawn by importance.

    Null and empty texts weigh zero and are drawn like others.  Repeated rows are
    drawn one by one, an empty table gives no rows, without target ids the models
    hardly differ, and columns other than the id and the text are not read.
    """
    ratio = train_models(docs, target_ids, id_column, text_column)
    return gumbel_top(importance_weights(docs, ratio, id_column, text_column), share, id_column, seed)
