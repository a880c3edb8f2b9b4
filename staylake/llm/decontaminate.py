"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Test items are cut into windows of consecutive words.  The automaton of all windows
reads each text once, with one letter for each lower-cased word, so its memory grows
with the words of the items and not with their characters.  Word positions lead back
to code points of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.text import as_text, encoded, keyed_texts, restore_key, word_bytes
from staylake.session import checkpoint_root

# The words that text.word_bytes finds, in the original text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Every Python worker holds an automaton of about 120 bytes for each byte of test items;
# more items than this are searched for in turn.
BLOCK_BYTES = 1 << 20

HITS = "array<struct<first:long,last:long,start:long,end:long>>"
SCHEMA = f"n_words long, hits {HITS}, item_ids array<string>"


def _letter(number: int) -> str:
    """A code point for a word; 0 stands for all words that no item has, and surrogates are left out."""
    return chr(number + 1 if number < 0xD7FF else number + 0x801)


def build_automaton(items: list[tuple], window: int):
    """The automaton of all windows and the letters of their words; None without any.

    A window's value is its word count and the items that hold it.
    """
    from ahocorasick import Automaton

    holders, letters = defaultdict(set), {}
    for item_id, text in items:
        words = word_bytes(encoded(text))
        line = "".join(letters.setdefault(w, _letter(len(letters))) for w in words)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            holders[line[at:at + window]].add(item_id)
    automaton = Automaton()
    for words, ids in holders.items():
        automaton.add_word(words, (len(words), ids))
    if holders:
        automaton.make_automaton()
    return (automaton, letters) if holders else None


def find_passages(text: str | None, automaton) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
    """Word count, stretches of matched words with their place in the text, and the matched items.

    A stretch is ``(first, last, start, end)``: word numbers and code points, ends exclusive.
    """
    words = word_bytes(encoded(text))
    found = []
    if automaton and words:
        windows, letters = automaton
        found = list(windows.iter("".join(map(letters.get, words, repeat("\0")))))
    if not found:
        return len(words), [], []
    last = np.array([end + 1 for end, _ in found])
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, last, -1)
    np.add.at(edges, last - [count for _, (count, _) in found], 1)
    hit = np.diff(np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8))
    places = [m.span() for m in WORD.finditer(as_text(text))]
    stretches = [(int(a), int(b), places[a][0], places[b - 1][1])
                 for a, b in zip(np.flatnonzero(hit == 1), np.flatnonzero(hit == -1), strict=True)]
    return len(words), stretches, sorted({i for _, (_, ids) in found for i in ids if i is not None})


def merged_stretches(first: pd.Series, last: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    """Stretches in order, with those that overlap or touch made one."""
    def merged(first: np.ndarray, *others: np.ndarray) -> list[tuple[int, int, int, int]]:
        order = np.argsort(first)
        first, last, start, end = (values[order] for values in (first, *others))
        reach = np.maximum.accumulate(last)
        begins = np.flatnonzero(np.append(True, first[1:] > reach[:-1])[:len(first)])
        ends = np.append(begins[1:], len(first))[:len(begins)] - 1
        columns = first[begins], reach[ends], start[begins], np.maximum.accumulate(end)[ends]
        return list(zip(*(c.tolist() for c in columns), strict=True))

    return pd.Series([merged(*parts) for parts in zip(first, last, start, end, strict=True)], dtype=object)


def _scan(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast([tuple(i) for i in items.collect()])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(shared.value, window)
        for batch in batches:
            found = [find_passages(t, automaton) for t in batch["text"]]
            out = pd.DataFrame(found, columns=["n_words", "hits", "item_ids"])
            out.insert(0, "key", batch["key"].to_numpy())
            yield out

    return texts.mapInPandas(run, f"key string, {SCHEMA}")


def _blocks(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> list[DataFrame]:
    """The test items in tables of about ``block_bytes`` each, so that the driver holds one at a time."""
    items = items.select(F.col(id_column).cast("string"), F.col(text_column).cast("string")).toDF("item", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // block_bytes + 1
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number) for number in range(count)]


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        item_id_column: str = "item_id", item_text_column: str = "text", window: int = 10,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, n_words, n_hit, item_ids, hits)`` for each document.

    ``n_hit`` counts the words inside any stretch of ``window`` words that a test
    item has too (an item of fewer words must occur whole), ``item_ids`` has those
    items as sorted text, and ``hits`` the stretches: word numbers ``first`` to
    ``last`` and code points ``start`` to ``end``, ends exclusive.  With more test
    items than ``block_bytes`` the texts are read once per block of items, with the
    same result.

    Null and empty texts have no words and no hits, as have null and empty items.
    An item with a null id marks words but is not named.  Repeated rows come out as
    often as they went in; an empty table of either kind is fine; other columns are
    not read.
    """
    texts = keyed_texts(docs, id_column, text_column)
    blocks = _blocks(items, item_id_column, item_text_column, block_bytes)
    if len(blocks) == 1:
        found = _scan(texts, blocks[0], window)
    else:
        checkpoint_root(docs.sparkSession)
        rows = texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "key").alias("key"), "text")
        rows = rows.select(F.to_json("key", {"ignoreNullFields": "false"}).alias("key"), "text").checkpoint()
        parts = _scan(rows, blocks[0], window)
        for block in blocks[1:]:
            parts = parts.union(_scan(rows, block, window))
        found = parts.groupBy("key").agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
        found = found.withColumn("key", F.get_json_object("key", "$.key")).withColumn(
            "hits", F.pandas_udf(merged_stretches, HITS)("hits.first", "hits.last", "hits.start", "hits.end"))
    hit_words = F.expr("aggregate(hits, 0L, (n, hit) -> n + hit.last - hit.first)")
    found = found.select("key", "n_words", hit_words.alias("n_hit"), "item_ids", "hits")
    return restore_key(found, docs, id_column)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text",
                      item_text_column: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any stretch of words from a test item, with all their columns.

    Null and empty texts stay, repeated rows stay or go together, and an empty table of
    either kind is fine.
    """
    checkpoint_root(docs.sparkSession)
    clean = docs
    for number, block in enumerate(_blocks(items, item_text_column, item_text_column, block_bytes)):
        # What one block leaves is stored, so that a worker holds one automaton at a time.
        clean = clean.checkpoint() if number else clean
        clean = clean.where(~_hit_column(clean, block, text_column, window))
    return clean


def _hit_column(docs: DataFrame, items: DataFrame, text_column: str, window: int):
    shared = docs.sparkSession.sparkContext.broadcast([tuple(i) for i in items.collect()])

    @F.pandas_udf("boolean")
    def hit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(shared.value, window)
        for texts in batches:
            yield pd.Series([bool(find_passages(t, automaton)[1]) for t in texts], dtype=bool)

    return hit(F.col(text_column).cast("string"))
