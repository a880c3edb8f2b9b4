"""Removal of lines that many documents repeat, such as menus, footers and notices.

Every line is known by a 128-bit hash.  Hashes are counted over all documents, and those
of more than one document go into an index cut into shards: a minimal perfect hash gives
each a slot in compact arrays of fingerprints, document counts and last documents.
Documents then probe the arrays with their hashes, shard by shard; no line travels.

Lines so frequent that a shard would be flooded with their probes are few: at most
``FREQUENT`` hashes can each have more than that part of all lines.  They have an index
of their own, small at any size of the corpus, which goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.graph import stored
from staylake.llm.perfect_hash import PerfectHash
from staylake.llm.text import encoded

FREQUENT = 1 << 16
SHARD_LINES = 1 << 17


def line_hashes(text: bytes, min_chars: int) -> tuple[list[int], np.ndarray]:
    """The places of the lines long enough to count, and their hashes as pairs of unsigned integers.

    White space at both ends and the case of A-Z make no difference.
    """
    keys = [(i, line) for i, line in enumerate(map(bytes.strip, text.lower().split(b"\n")))
            if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)]
    digests = b"".join([xxhash.xxh3_128_digest(line) for _, line in keys])
    return [i for i, _ in keys], np.frombuffer(digests, dtype="<u8").reshape(-1, 2)


@dataclass
class LineIndex:
    """How many documents hold each indexed line, and the mark of the last of them."""

    places: PerfectHash
    documents: np.ndarray
    last: np.ndarray

    COLUMNS = "levels binary, words binary, marks binary, documents binary, last binary"

    @classmethod
    def build(cls, lines: pd.DataFrame) -> LineIndex:
        """An index of ``low``, ``high``, ``documents`` and ``last`` of distinct lines."""
        low, high = (lines[c].to_numpy(dtype=np.int64).view(np.uint64) for c in ("low", "high"))
        places = PerfectHash.build(low, high)
        slots = places.slots(low, high)
        documents, last = np.zeros(len(lines), dtype=np.uint32), np.zeros(len(lines), dtype=np.int64)
        documents[slots] = np.minimum(lines["documents"].to_numpy(dtype=np.int64), (1 << 32) - 1)
        last[slots] = lines["last"].to_numpy(dtype=np.int64)
        return cls(places, documents, last)

    def to_row(self) -> list[bytes]:
        return [x.tobytes() for x in (self.places.levels, self.places.words, self.places.marks, self.documents, self.last)]

    @classmethod
    def from_row(cls, row: pd.Series) -> LineIndex:
        levels, words, marks, documents, last = (np.frombuffer(row[c], dtype=t) for c, t in zip(
            ("levels", "words", "marks", "documents", "last"), ("<i8", "<u8", "<u8", "<u4", "<i8"), strict=True))
        return cls(PerfectHash(levels, words, marks), documents, last)

    def superfluous(self, low: np.ndarray, high: np.ndarray, owners: np.ndarray, min_docs: int) -> np.ndarray:
        """Which lines enough documents hold, of which the owner is not the last."""
        slots = self.places.find(low, high)
        repeated = slots >= 0
        at = slots[repeated]
        repeated[repeated] = (self.documents[at] >= min_docs) & (self.last[at] != owners[repeated])
        return repeated


def _hashed(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(key, low, high)``: each line hash once per document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(line_hashes(encoded(t), min_chars)[1], axis=0) if isinstance(t, str) and len(t) >= min_chars
                     else np.zeros((0, 2), np.uint64) for t in batch["text"]]
            hashes = np.concatenate([np.zeros((0, 2), np.uint64), *found]).view(np.int64)
            yield pd.DataFrame({"key": np.repeat(batch["key"].to_numpy(dtype=object), [len(x) for x in found]),
                                "low": hashes[:, 0], "high": hashes[:, 1]})

    return docs.mapInPandas(run, "key string, low long, high long")


def _build_shards(counted: DataFrame, shards: int) -> DataFrame:
    """The index of all lines but the frequent ones: a row of arrays for each shard."""
    def build(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[int(lines["shard"].iloc[0]), *LineIndex.build(lines).to_row()]],
                            columns=["shard", "levels", "words", "marks", "documents", "last"])

    shard = F.pmod("high", F.lit(shards)).alias("shard")
    return counted.select(shard, "low", "high", "documents", "last").groupBy("shard").applyInPandas(
        build, f"shard long, {LineIndex.COLUMNS}")


def _probe(lines: DataFrame, index: DataFrame, frequent: LineIndex, shards: int, min_docs: int) -> DataFrame:
    """``(owner, lines)``: for each document the hashes of those lines, frequent ones aside, that it loses."""
    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = (batch[c].to_numpy(dtype=np.int64) for c in ("low", "high"))
            asked = batch[frequent.places.find(low.view(np.uint64), high.view(np.uint64)) < 0]
            yield asked.assign(shard=asked["high"] % shards)

    def ask(probes: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or arrays.empty:
            return pd.DataFrame({"owner": [], "low": []}, dtype=np.int64)
        low, high = (probes[c].to_numpy(dtype=np.int64).view(np.uint64) for c in ("low", "high"))
        lost = LineIndex.from_row(arrays.iloc[0]).superfluous(low, high, probes["owner"].to_numpy(dtype=np.int64), min_docs)
        return probes.loc[lost, ["owner", "low"]]

    probes = lines.select("owner", "low", "high").mapInPandas(rare, "owner long, low long, high long, shard long")
    lost = probes.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(ask, "owner long, low long")
    return lost.groupBy("owner").agg(F.collect_set("low").alias("lost"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and with ``n_lines`` and ``n_dropped`` of each text.

    A line of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stays only in the document with the largest id.  Lines are compared without white
    space at their ends and without the case of A-Z.  Null texts stay null and count as
    one empty line, as empty ones do.  Repeated rows count as documents of their own but
    keep or lose a line together, since they share an id; null ids come before all others.
    An empty table gives no rows.  Columns named ``n_lines`` and ``n_dropped`` are replaced.
    """
    kind, text = docs.schema[id_column].dataType, docs[text_column].cast("string")
    texts = docs.select(docs[id_column].cast("string").alias("key"), text.alias("text"))
    lines = stored(_hashed(texts, min_chars).select(F.col("key").cast(kind).alias("id"), "low", "high")
                   .withColumn("owner", F.xxhash64("id")), "line-hashes")
    counted = stored(lines.groupBy("low", "high").agg(F.count("*").alias("documents"), F.xxhash64(F.max("id")).alias("last"))
                     .where("documents > 1"), "line-counts")
    total = lines.count()
    shards, often = -(-total // SHARD_LINES) or 1, F.col("documents") > total / FREQUENT
    frequent = LineIndex.build(counted.where(often).toPandas())
    index = stored(_build_shards(counted.where(~often), shards), "line-index")
    lost = _probe(lines, index, frequent, shards, min_docs)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, owners: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for value, owner, rare in zip(texts, owners, lost, strict=True):
            data = encoded(value)
            places, hashes = line_hashes(data, min_chars)
            low, high = hashes[:, 0], hashes[:, 1]
            drop = frequent.superfluous(low, high, np.full(len(low), owner), min_docs)
            if rare is not None:
                drop |= np.isin(low.view(np.int64), rare)
            gone = {places[i] for i in np.flatnonzero(drop)}
            kept = b"\n".join([x for i, x in enumerate(data.split(b"\n")) if i not in gone]).decode() if gone else value
            rows.append((kept, data.count(b"\n") + 1, len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Always a merge join: texts are as many as documents, and the lines they lose grow with them.
    rows = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"), F.xxhash64(docs[id_column]).alias("owner"))
    done = rows.join(lost.hint("merge"), "owner", "left").select("row", cleaned("text", "owner", "lost").alias("cleaned"))
    others = [F.col("cleaned.text").alias(c) if c == text_column else F.col("row")[c].alias(c)
              for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*others, "cleaned.n_lines", "cleaned.n_dropped")
