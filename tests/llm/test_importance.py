"""Importance models against plain counting.  All texts are made up for the tests."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from staylake.llm import importance


def test_log_weights_equal_plain_counting(spark):
    texts = ["Good words, good ends.", "bad (bad) words", None, "", "GOOD é ends", "a b c d", "one\ttwo\x00three", "bad " * 40_000]
    rows = list(enumerate(texts)) + [(None, "no id"), (0, texts[0])]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, key string").repartition(3)
    targets = spark.createDataFrame([(0,), (0,), (4,), (None,), (99,)], "doc_id long")
    buckets = 1 << 20  # wide enough that these few features do not collide
    punctuation = re.escape("""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")

    def features(text):
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        found = re.findall(rf"[{punctuation}]+|[^\x00-\x20{punctuation}]+", lowered)
        return [*found, *zip(found, found[1:])]

    raw, target = (Counter(f for i, t in rows if keep(i) for f in features(t)) for keep in (lambda i: True, {0, 4}.__contains__))
    sums = sum(raw.values()) + buckets, sum(target.values()) + buckets
    ratio = importance.train_models(docs, targets, buckets=buckets)
    found = {r.doc_id: r.log_weight for r in importance.importance_weights(docs, ratio).collect()}
    for name, text in rows:
        expected = sum(math.log((target[f] + 1) / sums[1]) - math.log((raw[f] + 1) / sums[0]) for f in features(text))
        assert math.isclose(found[name], expected, rel_tol=1e-9, abs_tol=1e-9), text


def test_quick_test_never_misses_a_key(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    others = spark.range(3000, 30_000).select(F.col("id").cast("string").alias("key"))
    possible = importance.possible_keys(keys)
    assert keys.where(possible(F.col("key"))).count() == 3000
    assert others.where(possible(F.col("key"))).count() < 50
