"""Document fingerprints from prefix polynomial hashes.

One pass stores the hash of every prefix of a text.  From these arrays the hash of any
span follows by subtraction, so spans are compared in constant time and the longest
common extension of two places is found by binary search.  A fingerprint samples the
hashes of all spans of a fixed length, which makes fingerprints comparable.

Long texts are hashed in blocks.  The hash of a span does not depend on its place, so
results are the same, and the tables of powers stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.text import as_text, restore_key

# Arithmetic modulo a Mersenne prime, in which sums and products of 31 bits fit 64.
PRIME = (1 << 31) - 1
BASES = (911382323, 972663749)
SPAN = 16
SIZE = 64
BLOCK = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the 0th, 1st, ... power, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % PRIME])
    return out[:count]


class PowerTable:
    """Powers of the bases and of their inverses, grown as longer texts come."""

    def __init__(self):
        self.size = 0

    def upto(self, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if count > self.size:
            self.size = max(count, 2 * self.size, 1 << 12)
            self.tables = [(_powers(b, self.size), _powers(pow(b, -1, PRIME), self.size)) for b in BASES]
        return self.tables


POWERS = PowerTable()


class PrefixHashes:
    """Prefix hashes of one text (an array of code points) under both bases."""

    def __init__(self, points: np.ndarray):
        self.size = len(points)
        tables = POWERS.upto(self.size + 1)
        values = points.astype(np.uint64) + np.uint64(1)
        self.inverse = [inverse for _, inverse in tables]
        self.prefix = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:self.size] % PRIME) % PRIME]).astype(np.uint32)
                       for powers, _ in tables]

    def spans(self, starts: np.ndarray | int, length: int, base: int = 0) -> np.ndarray:
        """Hashes of the spans of ``length`` from each start; equal spans have equal hashes."""
        prefix = self.prefix[base]
        # Two numbers of 31 bits still add up to 32.
        return (prefix[starts + length] + PRIME - prefix[starts]) % PRIME * self.inverse[base][starts] % PRIME

    def same(self, at: int, other: PrefixHashes, there: int, length: int) -> bool:
        """Whether two spans are equal, by both bases."""
        return all(self.spans(at, length, b) == other.spans(there, length, b) for b in range(len(self.prefix)))

    def extension(self, at: int, other: PrefixHashes, there: int) -> int:
        """How many characters two texts share from two places on."""
        low, high = 0, min(self.size - at, other.size - there)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(at, other, there, middle) else (low, middle - 1)
        return low


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def hashed_blocks(text: np.ndarray, span: int = SPAN, block: int = BLOCK) -> Iterator[PrefixHashes]:
    """Prefix hashes of a text, a block at a time; each goes on for ``span - 1`` characters, so that no span is cut."""
    for at in range(0, max(1, len(text) - span + 1), block):
        yield PrefixHashes(text[at:at + block + span - 1])


def _smallest(hashes: PrefixHashes, span: int, size: int) -> np.ndarray:
    length = min(span, hashes.size)
    found = hashes.spans(np.arange(hashes.size - length + 1), length) + np.uint64(length < span)
    found = found * np.uint64(0x9E3779B97F4A7C15)
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    if len(found) > 8 * size:
        # Repeats are few, so somewhat more than the wanted count nearly always suffices.
        least = found[found <= np.partition(found, 4 * size)[4 * size]]
        few = np.unique(least)[:size]
        if len(few) == size:
            return few.astype(np.uint32)
    return np.unique(found)[:size].astype(np.uint32)


def fingerprint(blocks: list[PrefixHashes], span: int = SPAN, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest scrambled hashes of all spans; a shorter text is one span."""
    return np.unique(np.concatenate([_smallest(b, span, size) for b in blocks]))[:size]


def common_start(one: list[PrefixHashes], other: list[PrefixHashes], block: int = BLOCK) -> int:
    """How many characters two texts share from their start."""
    for number, (a, b) in enumerate(zip(one, other)):
        shared = a.extension(0, b, 0)
        if shared < block:
            break
    return number * block + shared


def likeness(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> float:
    """The estimated share of spans that two texts have in common, 0 to 1 (Dice coefficient)."""
    union = np.union1d(one, other)[:size]
    shared = np.isin(union, one).astype(int) @ np.isin(union, other) / len(union)
    return float(2 * shared / (1 + shared))


def as_hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


@dataclass
class Document:
    """A text with the prefix hashes of its blocks and its fingerprint."""

    key: str | None
    text: str

    def __post_init__(self):
        self.blocks = list(hashed_blocks(points(self.text)))
        self.marks = fingerprint(self.blocks)


def compare_with_edit(doc: Document, after: Document) -> tuple:
    """Replace a text's last quarter by the start of the next text and compare the two."""
    text, quarter = doc.text, len(doc.text) // 4
    edited = Document(None, text[:len(text) - quarter] + after.text[:quarter])
    return (doc.key, len(text), hashlib.sha256(edited.text.encode("utf-8", "surrogatepass")).hexdigest(), as_hex(doc.marks),
            as_hex(edited.marks), likeness(doc.marks, edited.marks), likeness(doc.marks, after.marks),
            common_start(doc.blocks, edited.blocks))


def _in_order(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, text, part, own)`` sorted by id inside each ``part``, a range of ids held by one partition.

    Each part ends with a copy of the next part's first row, for which ``own`` is
    false; the last part ends with the very first row.  The driver only sees one row
    per part.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).withColumn(
        "rank", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))))
    bounds = ranked.where("id is not null").approxQuantile("rank", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    ranked = Bucketizer(splits=splits, inputCol="rank", outputCol="part").transform(ranked)
    first = sorted((r.part, r.rank) for r in ranked.groupBy("part").agg(F.min("rank").alias("rank")).collect())
    heads = docs.sparkSession.createDataFrame(
        [(part, rank, first[i - 1][0]) for i, (part, rank) in enumerate(first)], "part double, head double, before double")
    places = F.when(F.col("rank") == F.col("head"), F.array(
        F.struct("part", F.lit(True).alias("own")), F.struct(F.col("before").alias("part"), F.lit(False).alias("own")))
    ).otherwise(F.array(F.struct("part", F.lit(True).alias("own"))))
    placed = ranked.join(F.broadcast(heads), "part").select("id", "rank", "text", F.explode(places).alias("place"))
    return (placed.select(F.col("id").cast("string").alias("key"), "id", "rank", "text", "place.*")
            .repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", F.desc("own"), "rank", "id", "text")
            .select("key", "text", "part", "own"))


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of each text, and how it holds up when the text is edited.

    The edited text has its last quarter replaced by as many characters (or all) of
    the next document in order of id; the last document is followed by the first.
    Returns ``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_unchanged)``: the likeness, 0 to 1, of the fingerprint
    to those of the edited text and of the next document, and the number of characters
    before the first one that the edit changed.

    Ids must be numbers; null ids come first, and repeated ids go by text.  Null texts
    are empty, and empty texts are like each other only.  A single document follows
    itself, an empty table gives no rows, and other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for key, text, own in zip(batch["key"], map(as_text, batch["text"]), batch["own"], strict=True):
                if last is None and not own:
                    continue
                doc = Document(key, text)
                if last is not None:
                    rows.append(compare_with_edit(last, doc))
                last = doc if own else None
            yield pd.DataFrame(rows, columns=["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next", "n_unchanged"])

    found = _in_order(docs, id_column, text_column).mapInPandas(
        run, "key string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, n_unchanged long")
    return restore_key(found, docs, id_column)
