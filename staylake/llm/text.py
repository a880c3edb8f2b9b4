"""Byte-level helpers shared by the text operators.

Texts are handled as UTF-8 bytes: byte tables lower-case, classify and split a
whole text in a few C-speed passes, and never touch the bytes of non-ASCII letters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER = bytes(range(256)).lower()

# ASCII letters and digits and every byte of a non-ASCII character belong to
# words; all other ASCII characters separate them.
WORD_TABLE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def as_text(value: object) -> str:
    """The text itself, or empty text for a null."""
    return value if isinstance(value, str) else ""


def encoded(value: object) -> bytes:
    """A text as UTF-8; null is empty and lone surrogates become question marks."""
    return as_text(value).encode("utf-8", "replace")


def word_bytes(text: bytes) -> list[bytes]:
    """The lower-cased words of an encoded text."""
    return text.translate(WORD_TABLE).split()


def chunks(frame: pd.DataFrame, column: str, size: int = 4 << 20):
    """Consecutive slices of a frame holding about ``size`` characters of text each.

    Vectorised steps need several bytes per character; slicing keeps their memory
    the same whatever the batch size and however long single texts are.
    """
    lengths = frame[column].map(lambda t: len(as_text(t))).to_numpy(dtype=np.int64)
    groups = np.cumsum(lengths) // size
    start = 0
    for end in [*(np.flatnonzero(np.diff(groups)) + 1), len(frame)] if len(frame) else []:
        yield frame.iloc[start:end]
        start = end


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key`` and ``text`` of a table, the id as text: pandas turns long ids beside nulls into floats."""
    return docs.select(docs[id_column].cast("string").alias("key"), docs[text_column].cast("string").alias("text"))


def restore_key(frame: DataFrame, docs: DataFrame, id_column: str) -> DataFrame:
    """Turn the ``key`` column back into the id column it came from."""
    kept = [frame[c] for c in frame.columns if c != "key"]
    return frame.select(F.col("key").cast(docs.schema[id_column].dataType).alias(id_column), *kept)
