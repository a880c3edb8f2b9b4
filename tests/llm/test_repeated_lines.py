"""Removal of repeated lines against plain counting, and the perfect hash.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from staylake.llm import lines
from staylake.llm.perfect_hash import PerfectHash


def key(line):
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\v\f\r"))


def expected(rows, min_chars=20, min_docs=3):
    holders = {}
    for name, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            if len(line) >= min_chars:
                holders.setdefault(line, []).append(-1 if name is None else name)
    result = []
    for name, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(h := holders.get(key(x), [])) < min_docs or max(h) == (-1 if name is None else name)]
        result.append((name, None if text is None else "\n".join(kept), len(every), len(every) - len(kept)))
    return sorted(result, key=str)


# With few frequent lines, the rest goes through shards of a few lines each.
@pytest.mark.parametrize(("frequent", "shard_lines"), [(1 << 16, 1 << 17), (12, 50), (1, 7)])
def test_equals_plain_counting(spark, monkeypatch, frequent, shard_lines):
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    rng = random.Random(5)
    pool = [f"a line number {i} of the pool, ÄÖ" for i in range(40)] + ["short", "", "   ", "ßéíóúñ" * 3 + "x", "ßéíóúñ" * 3 + "xyz"]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) + rng.choice(["", "\r"])
                       for x in rng.choices(pool, weights=range(len(pool), 0, -1), k=rng.randint(1, 9))) for _ in range(60)]
    common = "every document has this footer line"
    rows = list(enumerate([t + "\n" + common for t in texts])) + [(900, None), (901, ""), (902, "\n\n"), (None, common), (3, texts[3])]
    rows += [(903, "x" * 3_000_000 + "\n" + common)]
    docs = spark.createDataFrame([(i, t, "k", 0, 0) for i, t in rows], "doc_id long, text string, owner string, lost long, n_lines int")
    found = lines.drop_repeated_lines(docs.repartition(4))
    assert found.columns == ["doc_id", "text", "owner", "lost", "n_lines", "n_dropped"]
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()], key=str) == expected(rows)


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 64, size=(20_000, 2), dtype=np.uint64)
    keys[1] = keys[0] ^ np.array([0, 1], np.uint64)  # equal in one half
    built = PerfectHash.build(keys[:10_000, 0], keys[:10_000, 1])
    assert sorted(built.find(keys[:10_000, 0], keys[:10_000, 1])) == list(range(10_000))
    assert (built.find(keys[10_000:, 0], keys[10_000:, 1]) == -1).all()
    assert len(built.words) * 64 < 5 * 10_000
    nothing = PerfectHash.build(keys[:0, 0], keys[:0, 1])
    assert (nothing.find(keys[:9, 0], keys[:9, 1]) == -1).all()
