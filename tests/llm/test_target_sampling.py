"""Resampling towards a target against plain counting.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from staylake.llm import target_sampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(rows, target, percent, buckets=10_000):
    bucket = lambda f: crc32(f.encode()) % buckets
    raw = Counter(bucket(f) for _, t in rows for f in features(t)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t)[1])
    sources, targets = sum(raw.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[i] + 1) * (sources + buckets) / ((raw[i] + 1) * (targets + buckets))))
             for i in range(buckets)]
    scored = []
    for name, text in rows:
        count, found = features(text)
        weight = sum(gains[bucket(f)] for f in found) // len(found) if found else 0
        noise = (int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scored.append([name, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None, count])
    drawn = sorted((r for r in scored if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawn[:percent * len(drawn) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in scored)


@pytest.mark.parametrize("slice_bytes", [1 << 22, 300])
def test_equals_plain_counting(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(target_sampling, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)
    pool = ["Alpha", "beta", "GAMMA", "δέλτα", "7", "naïve", "x" * 300, "漢字"] + [f"w{i}" for i in range(60)]
    texts = [rng.choice([" ", ", ", "\n", "@[`{\x7f"]).join(rng.choices(pool, k=rng.randint(1, 80))) for _ in range(80)]
    texts += [None, "", " .", "one", ",lead and trail,", "\x00zero\x00byte", texts[0], texts[0], "long " * 200_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, rank int")
    target = [texts[1], "beta alpha beta", None, ""]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.sample_towards(docs.repartition(3), items, 25)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, target, 25)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.sample_towards(none, none, 25).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "short")], "doc_id long, text string")
    rows = target_sampling.sample_towards(docs, none, 100).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert len(rows) == 4
