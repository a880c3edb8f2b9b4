"""SimHash near-duplicates found by meet-in-the-middle ball hashing.

Two fingerprints at most two bits apart meet half way: when each emits itself and
its 64 one-bit variants, both emit the value between them.  For three bits the odd
one must fall into one of three blocks of the fingerprint, so the same is done with
each block left out in turn, and what meets there is verified.

Skew does no harm.  Copies share a fingerprint and count once.  At most 65
fingerprints can meet at a full value, so a group is a 64-bit set of flipped bits,
not a list.  And with a block left out, fingerprints are only compared if the first
step has not joined them yet.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.graph import components, stored
from staylake.llm.text import LOWER, encoded

# Three blocks of 21, 21 and 22 bits.
BLOCKS = ((0, 21), (21, 42), (42, 64))


def simhash(text: str | None, shingle_words: int, seed: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 if it has no words."""
    from xxhash import xxh64_intdigest

    words = encoded(text).translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=seed), map(b" ".join, runs)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text_column: str = "text", shingle_words: int = 3, seed: int = 42):
    """A column with the SimHash of a text: words between ASCII white space, A-Z lower-cased."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words, seed) for t in texts], dtype="int64")

    return fingerprints(F.col(text_column).cast("string"))


def _flip(value: str, bits: str) -> str:
    return f"transform({bits}, i -> {value} ^ shiftleft(1L, i))"


def _close_links(prints: DataFrame) -> DataFrame:
    """Links joining all fingerprints at most two bits apart, one star per meeting value."""
    variants = prints.select(F.explode(F.expr(
        "transform(sequence(-1, 63), i -> named_struct("
        "'middle', if(i < 0, f, f ^ shiftleft(1L, i)), 'flips', if(i < 0, 0L, shiftleft(1L, i)), 'own', i < 0))"
    )).alias("v")).select("v.*")
    met = (variants.groupBy("middle").agg(F.bit_or("flips").alias("flips"), F.max("own").alias("own"))
           .where("bit_count(flips) + int(own) > 1"))
    bits = "filter(sequence(0, 63), i -> getbit(flips, i) = 1)"
    members = F.expr(f"concat(if(own, array(middle), array()), {_flip('middle', bits)})")
    return (met.select(members.alias("m"))
            .select(F.col("m")[0].alias("a"), F.explode(F.expr("slice(m, 2, 64)")).alias("b")).distinct())


def _bridges(groups: DataFrame) -> DataFrame:
    """Links between groups ``(f, g)`` that have fingerprints three bits apart."""
    keys = []
    for number, (low, high) in enumerate(BLOCKS):
        dropped = ((1 << high) - (1 << low)) - ((1 << 64) if high == 64 else 0)
        kept = f"((f & ~({dropped}L)) | shiftleft({number}L, {low}))"
        bits = f"filter(sequence(0, 63), i -> i < {low} or i >= {high})"
        keys.append(f"array({kept}), {_flip(kept, bits)}")
    variants = groups.select("f", "g", F.explode(F.expr(f"concat({', '.join(keys)})")).alias("middle"))
    # A window finds the few values where groups meet and keeps their rows in one shuffle of the variants.
    meeting = Window.partitionBy("middle")
    met = (variants.withColumns({"low": F.min("g").over(meeting), "high": F.max("g").over(meeting)})
           .where("low <> high").select("f", "g", "middle").checkpoint())
    left, right = met.alias("l"), met.alias("r")
    return (left.join(right, F.expr("l.middle = r.middle and l.g < r.g and bit_count(l.f ^ r.f) <= 3"))
            .select(F.col("l.g").alias("a"), F.col("r.g").alias("b")).distinct())


def _joined(table: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """``table`` with its group names in ``column`` replaced by those of ``groups(node, component)``."""
    named = groups.withColumnRenamed("node", column)
    return (table.join(named, column, "left").withColumn(column, F.coalesce("component", column)).drop("component"))


def _spread(prints: DataFrame) -> DataFrame:
    """The same rows over all shuffle partitions: each is small, but grows a hundredfold in variants."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(f, g)`` for distinct fingerprints ``f``: all that links of few bits can reach share ``g``."""
    if max_distance not in (2, 3):
        raise ValueError("max_distance must be 2 or 3")
    prints = _spread(prints)
    groups = _joined(prints.select("f", F.col("f").alias("g")), components(_close_links(prints)), "g")
    if max_distance == 3:
        groups = _spread(groups).checkpoint()
        groups = _joined(groups, components(_bridges(groups)), "g")
    return groups


def _grouped(table: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, g, first)``: the group of each fingerprint, and the group's least ``place``."""
    prints = table.groupBy("fingerprint").agg(F.min("place").alias("place"))
    linked = link_fingerprints(prints.select(F.col("fingerprint").alias("f")), max_distance)
    linked = linked.join(prints, linked.f == prints.fingerprint).select("fingerprint", "g", "place").checkpoint()
    return linked.join(linked.groupBy("g").agg(F.min("place").alias("first")), "g").drop("place")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest id that can
    be reached over links of at most ``max_distance`` bits, the row's own included;
    it is null only where a whole group has null ids.  Null and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows come out as often
    as they went in, an empty table gives no rows, and other columns are not read.
    """
    place = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"))
    table = stored(docs.select(place.alias("place"), fingerprint_column(text_column, shingle_words).alias("fingerprint")),
                   "simhash")
    return table.join(_grouped(table, max_distance), "fingerprint").select(
        F.col("place.id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all columns of ``docs``.

    The row with the smallest id stays, and of rows that repeat it the first stored;
    a null id stays only where its whole group has none.  Texts without words are
    copies of each other.
    """
    place = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"),
                     F.monotonically_increasing_id().alias("row"))
    table = stored(docs.select(F.struct(*docs.columns).alias("document"), place.alias("place"),
                               fingerprint_column(text_column, shingle_words).alias("fingerprint")), "simhash")
    first = _grouped(table.select("place", "fingerprint"), max_distance).select("first.row").distinct()
    return table.withColumn("row", F.col("place.row")).join(first, "row", "left_semi").select("document.*")
