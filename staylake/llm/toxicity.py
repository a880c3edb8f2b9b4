"""Toxicity scores from gradient-boosted trees over dense text features.

The features are rates: words of an insult lexicon, those near a second-person word,
those only readable after undoing character swaps, capitals and punctuation.  The
lexicon is a short fixed list and the words that labelled toxic texts share and clean
ones lack.  Isotonic regression on texts kept from the trees turns their output into
probabilities.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.text import WORD_TABLE, encoded, word_bytes
from staylake.session import checkpoint_root

# Insults that count before any label is seen.
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "trash", "garbage", "scum", "vermin", "worthless",
           "pathetic", "disgusting", "clown", "fool", "ugly", "bastard", "bitch", "asshole", "shit", "fuck")
# Second-person words in English, German, French and Spanish.
YOU = frozenset("you your yours u du dich dir dein deine tu te toi ton vous votre usted ustedes tus".encode().split())
# Characters that stand in for letters.
SWAPS = bytes.maketrans(b"013457@$!", b"oieastasi")

CAPITALS = string.ascii_uppercase.encode()
PUNCTUATION = string.punctuation.encode()
NEAR = 5


def features(text: str | None, lexicon: frozenset[bytes]) -> list[float]:
    """Rates per word or byte; a text without words has none of anything."""
    data = encoded(text)
    words = word_bytes(data)
    if not words:
        return [0.0] * 8
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    plain = data.translate(SWAPS, b"*.-_").translate(WORD_TABLE).split()
    hidden = max(0, sum(map(lexicon.__contains__, plain)) - len(hits))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    marks = len(data) - len(data.translate(None, PUNCTUATION))
    return [len(hits) / len(words), float(len(hits)), float(len({words[i] for i in hits})), near / len(words),
            hidden / len(words), float(hidden), capitals / len(data), marks / len(data)]


def _feature_column(text: Column, lexicon: frozenset[bytes]) -> Column:
    @F.pandas_udf("array<double>")
    def rates(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, lexicon) for t in texts], dtype=object)

    return array_to_vector(rates(text.cast("string")))


@dataclass
class ToxicityModel:
    """A lexicon, the trees and their calibration; without trees every score is ``share``."""

    lexicon: frozenset[bytes]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_column: str = "text", score_column: str = "score") -> DataFrame:
        """``docs`` with the probability that a text is toxic.

        All texts get a score, null and empty ones too (as texts without any feature).
        The score column replaces one of the same name; other columns may have any name.
        """
        if self.trees is None:
            return docs.withColumn(score_column, F.lit(self.share))
        packed = docs.select(F.struct(*(docs[c] for c in docs.columns if c != score_column)).alias("document"),
                             _feature_column(docs[text_column], self.lexicon).alias("features"))
        scored = self.calibration.transform(
            self.trees.transform(packed).withColumn("chance", vector_to_array("probability")[1]))
        return scored.select("document.*", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias(score_column))


def _learned_words(labelled: DataFrame) -> list[str]:
    """Words in a hundredth of the toxic texts (four at least), and ten times rarer in clean ones.

    Equal texts count once, so a much copied one does not fill the lexicon.
    """
    single = labelled.dropDuplicates(["toxic", "text"])
    words = single.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    sizes = {r.toxic: r["count"] for r in single.groupBy("toxic").count().collect()}
    found = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = F.col("bad") / max(1, sizes.get(1, 0)), (F.col("good") + 1) / max(1, sizes.get(0, 0))
    return [r.word for r in found.where((F.length("word") > 2) & (F.col("bad") >= 4) & (bad >= 0.01) & (bad > 10 * good))
            .select("word").collect()]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic", sample: int = 12_000) -> ToxicityModel:
    """Fit on about ``sample`` labelled documents at most, chosen by a hash of their id.

    A document with several labels counts as toxic if one says so; null labels, and
    labels without a document, are ignored.
    """
    checkpoint_root(docs.sparkSession)
    known = (labels.select(F.col(id_column).alias("key"), F.col(label_column).cast("int").alias("toxic")).dropna()
             .groupBy("key").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, sample / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = (docs.select(docs[id_column].alias("key"), docs[text_column].cast("string").alias("text"))
                .join(F.broadcast(picked), "key").select("key", F.coalesce("text", F.lit("")).alias("text"), "toxic")
                .checkpoint())
    lexicon = frozenset(w.encode() for w in (*INSULTS, *_learned_words(labelled)))
    rows = labelled.select("key", F.col("toxic").cast("double"), _feature_column(labelled.text, lexicon).alias("features")
                           ).coalesce(2).checkpoint()
    kept = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(4)) == 0
    grown, held = rows.where(~kept), rows.where(kept)
    rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if any(part.select("toxic").distinct().count() < 2 for part in (grown, held)):
        return ToxicityModel(lexicon, rate)
    trees = GBTClassifier(labelCol="toxic", maxIter=8, maxDepth=3, stepSize=0.3, seed=7,
                          cacheNodeIds=False).fit(grown)
    chances = trees.transform(held).select("toxic", vector_to_array("probability")[1].alias("chance"))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="calibrated").fit(chances)
    return ToxicityModel(lexicon, rate, trees, calibration)
