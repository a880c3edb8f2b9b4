"""Language identification with a byte convolutional network.

A text is cut into windows of a fixed number of bytes, the network scores every
window, and the text's languages are weighed by the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.convolution import ByteNetwork
from staylake.llm.text import as_text, chunks, encoded, keyed_texts, restore_key, word_bytes

WINDOW = 128
UNKNOWN = "und"
# Digits say nothing about a language.
DIGITS = bytes.maketrans(b"0123456789", b" " * 10)


def windows(text: str | None) -> bytes:
    """The words of a text, padded with zeros to whole windows; empty without letters."""
    line = b" ".join(word_bytes(encoded(text).translate(DIGITS)))
    if not any(c.isalpha() for c in as_text(text)):
        return b""
    return line + bytes(-len(line) % WINDOW or (0 if line else WINDOW))


@dataclass
class LanguageModel:
    """Languages in the order of the network's classes."""

    languages: list[str]
    net: ByteNetwork | None

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        cut = [windows(t) for t in texts]
        counts = np.array([len(c) // WINDOW for c in cut])
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        full = np.flatnonzero(counts)
        if not len(full) or not self.languages:
            return list(names), scores
        if self.net is None:
            names[full], scores[full] = self.languages[0], 1.0
            return list(names), scores
        codes = np.frombuffer(b"".join(cut), dtype=np.uint8).reshape(-1, WINDOW)
        starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
        mean = np.add.reduceat(self.net.probabilities(codes), starts, axis=0) / counts[full, None]
        names[full] = np.array(self.languages, dtype=object)[mean.argmax(axis=1)]
        scores[full] = np.clip(mean.max(axis=1), 0, 1)
        return list(names), scores


def train_language_model(docs: DataFrame, text_column: str = "text", label_column: str = "lang",
                         sample: int = 600) -> LanguageModel:
    """Fit on at most about ``sample`` labelled texts of each language, chosen by a hash.

    Each gives two windows.  Null labels and texts without letters are left out; with
    a single language that one is always predicted, and with none all are unknown.
    """
    labelled = docs.select(docs[text_column].cast("string").alias("text"), docs[label_column].alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    languages = sorted(counts)
    if len(languages) < 2:
        return LanguageModel(languages, None)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample / n))))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                data = windows(text)
                places = {0, len(data) // WINDOW // 2} if data else ()
                rows += [(data[p * WINDOW:(p + 1) * WINDOW], label) for p in sorted(places)]
            yield pd.DataFrame(rows, columns=["window", "label"])

    rows = picked.mapInPandas(cut, "window binary, label string").orderBy("window", "label").collect()
    if not rows:
        return LanguageModel(languages[:1], None)
    codes = np.frombuffer(b"".join(bytes(r.window) for r in rows), dtype=np.uint8).reshape(-1, WINDOW)
    labels = np.array([languages.index(r.label) for r in rows])
    weights = (len(rows) / len(languages) / np.maximum(np.bincount(labels, minlength=len(languages)), 1))[labels]
    return LanguageModel(languages, ByteNetwork.fit(codes, labels, weights, widths=(2, 3, 4), epochs=5))


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of each whole text.

    Null texts and texts without letters are ``und`` with score 0.  Repeated rows come
    out as often as they went in, an empty table gives no rows, and only the id and the
    text are read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "text"):
                names, scores = model.predict(list(part["text"]))
                yield pd.DataFrame({"key": part["key"], "lang_pred": names, "score": scores})

    found = keyed_texts(docs, id_column, text_column).mapInPandas(run, "key string, lang_pred string, score double")
    return restore_key(found, docs, id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all documents, chosen by a checksum of their id, that models never learn from."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 5 == 0
