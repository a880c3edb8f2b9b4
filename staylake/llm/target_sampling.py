"""Resampling towards a target distribution, with whole columns at a time.

Words and pairs of adjacent words of all documents and of the target texts are counted
in hash buckets.  A bucket's gain says how much more the target uses it, a document's
weight is the mean gain of its features, and Gumbel noise turns the largest sums into a
sample without replacement.

Texts stay in Arrow arrays: a kernel lower-cases them, one splits them at everything
that is no word, the lists are flattened and the words encoded by a dictionary.  Pairs
are then sums of shifted dictionary indices, so each distinct word and pair is hashed
once per slice of text, and gains are looked up by index and summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.graph import stored

# Everything in ASCII but digits and letters; texts are lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 1 << 22


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of about ``SLICE_BYTES`` of text, so that memory does not grow with the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts.slice(start, end - start)


def _zero_byte_steps() -> np.ndarray:
    """What a zero byte does to each value of a CRC-32's lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (table & np.uint32(1)) * np.uint32(0xEDB88320)
    return table


ZERO_BYTE = _zero_byte_steps()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32s of joined texts, from those of both parts and the length of the second.

    The first part's value goes on through as many zero bytes as the second part has,
    by powers of two: eight steps for a word of 128 bytes, however many pairs there are.
    """
    moved = first.copy()
    step = np.stack([ZERO_BYTE, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k - 8) for k in (1, 2, 3))])
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> power & 1)
        moved[chosen] = _through(step, moved[chosen])
        step = _through(step, step)
    return moved ^ second


def _through(step: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by its results for each value of each byte."""
    return (step[0][values & np.uint32(255)] ^ step[1][values >> np.uint32(8) & np.uint32(255)]
            ^ step[2][values >> np.uint32(16) & np.uint32(255)] ^ step[3][values >> np.uint32(24)])


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, the text number of each feature, its index, and the bucket of each index.

    Features are all words and all pairs of adjacent words, joined by a space.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    flat, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(flat), 0)  # a text that starts or ends with a separator has an empty part there
    coded, owners = flat.filter(real).dictionary_encode(), owners.filter(real).to_numpy().astype(np.int64)
    words, index = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    together = owners[1:] == owners[:-1]
    pairs = pa.array((index[:-1] * len(words) + index[1:])[together]).dictionary_encode()
    firsts, seconds = np.divmod(pairs.dictionary.to_numpy(), max(1, len(words)))
    single, opened = (np.array([crc32(w + end) for w in words], dtype=np.uint32) for end in (b"", b" "))
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    hashes = np.concatenate([single, joined_crcs(opened[firsts], single[seconds], lengths[seconds])])
    return (np.bincount(owners, minlength=len(texts)), np.concatenate([owners, owners[1:][together]]),
            np.concatenate([index, len(words) + pairs.indices.to_numpy()]), hashes.astype(np.int64) % buckets)


def bucket_counts(texts: DataFrame, buckets: int, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                _, _, found, places = features(part, buckets)
                np.add.at(sums, places, np.bincount(found, minlength=len(places)))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "n"])

    rows = (texts.select(texts[text_column].cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    sums = np.zeros(buckets, dtype=np.int64)
    sums[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return sums


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target and raw shares, rounded down."""
    sources, targets, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (sources + buckets) / ((s + 1) * (targets + buckets))))
                     for s, t in zip(raw.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, n_features, weight)``: the mean gain of a text's features, rounded down."""
    names = ["key", "n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _slices(batch.column(1)):
                words, owners, found, places = features(part, len(gains))
                # Owners ascend within the words and within the pairs.
                split = int(words.sum())
                sums = sum(_segment_sums(gains[places].take(x), o, len(part)) for x, o in (
                    (found[:split], owners[:split]), (found[split:], owners[split:])))
                counts = np.bincount(owners, minlength=len(part))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), *map(pa.array, (
                    words, counts, sums // np.maximum(counts, 1)))], names=names)
                start += len(part)

    kind = docs.schema[id_column].dataType
    texts = docs.select(docs[id_column].cast("string").alias("key"), docs[text_column].cast("string").alias("text"))
    found = texts.mapInArrow(run, "key string, n_words long, n_features long, weight long")
    return found.select(F.col("key").cast(kind).alias(id_column), *names[1:])


def _segment_sums(values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values of each owner; owners ascend."""
    sums = np.zeros(size, dtype=np.int64)
    if len(owners):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sums[owners[starts]] = np.add.reduceat(values, starts)
    return sums


def gumbel_noise(id_column: str, seed: int) -> Column:
    """Thousandths of Gumbel noise drawn from a hash of the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(even)))


def ranked(frame: DataFrame, order: list[Column]) -> DataFrame:
    """``frame`` with ``rank`` from 1 in the given order, however many rows there are.

    Rows are dealt into sorted ranges.  A row's rank is its place in its range after the
    sizes of all ranges before, and only those sizes reach the driver.
    """
    # The upper bits of the increasing id name the range, the lower 33 the place in it.
    placed = stored(frame.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "ranked-ranges")
    part = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    starts = placed.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)], "part long, before long")
    joined = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    return joined.select(*frame.columns, (F.col("_place").bitwiseAND((1 << 33) - 1) + F.col("before") + 1).alias("rank"))


def sample_towards(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, buckets: int = 10_000,
                   seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of all documents; ``rank`` is null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded
    down, by the highest scores and then the smaller ids.  Null and empty texts have no
    features and weigh 0.  Repeated rows are drawn one by one, a null id comes before
    others of its score, an empty table gives no rows, and other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, text_column), bucket_counts(target, buckets, text_column))
    scored = stored(weigh(docs, gains, id_column, text_column)
                    .withColumn("score", F.col("weight") + gumbel_noise(id_column, seed)), "sample-scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = [id_column, "n_features", "weight", "score"]
    chosen = ranked(scored.where(long_enough).select(columns), [F.desc("score"), F.asc(id_column)]).select(*columns, rank.alias("rank"))
    return chosen.union(scored.where(~long_enough).select(*columns, F.lit(None).cast("long")))
