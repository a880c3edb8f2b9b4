"""Hierarchical multi-length packing of tokenized documents into training sequences.

Sequences come in several context sizes.  A document is routed to the smallest
size that holds it (longer ones are first cut into full windows of the largest
size), each window is then filled up with the longest shorter pieces that still
fit, and the last gap is closed by cutting a piece.  Every window is therefore
exactly full, but for one at the end of each input partition.  Sequences are then
gathered into steps that all hold the same number of tokens, but for the last of each
partition; the sequences of a step have one size as far as possible, since those cost
the same to train on.

Packing runs inside each input partition and needs no shuffle: a partition is
read as a stream, and at most ``BUFFER_TOKENS``, one step and one text wait.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staylake.llm.text import as_text, keyed_texts, restore_key

WINDOWS = (256, 512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 16
BUFFER_TOKENS = 1 << 21
END_ID = 2

# Sequence and step numbers leave this many bits for counting within a partition.
PARTITION_BITS = 32

PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds(dict):
    """Token ids (packed as unsigned 16- or 32-bit integers) of space-separated words.

    The vocabulary drops white space and never merges across it, so a text's ids
    are the ids of its words in a row.  Words are encoded once and remembered; a
    word with punctuation around plain letters is put together from its parts,
    which the tokenizer also treats separately.
    """

    def __init__(self, path: str, capacity: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.capacity = capacity
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(256) if chr(c).isalpha()]
        self.spelling = {ord(c): spell.pre_tokenize_str(c)[0][0] for c in letters}
        self.splits_words = self._splits_words()

    def _splits_words(self) -> bool:
        """Whether letters and the punctuation around them are always encoded apart."""
        whole = self.tokenizer.encode("(Één,\nzwei!?", add_special_tokens=False).ids
        parts = [i for p in ("(", "één", ",", "zwei", "!?")
                 for i in self.tokenizer.encode(p, add_special_tokens=False).ids]
        letters = [t.id for t in self.tokenizer.model.tokenize("één".translate(self.spelling))]
        return whole == parts and letters == self.tokenizer.encode("één", add_special_tokens=False).ids

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.strip(PUNCTUATION)
        if self.splits_words and core.isalpha() and max(core) < "Ā":
            if core != word:
                at = word.index(core)
                found = self[word[:at]] + self[core] + self[word[at + len(core):]]
            elif not core.islower():
                found = self[core.lower()]
            else:
                found = self._pack([t.id for t in self.tokenizer.model.tokenize(core.translate(self.spelling))])
        else:
            found = self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= self.capacity:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=self.dtype)


class Packer:
    """Fills windows from a stream of token arrays and numbers sequences and steps.

    A piece is ``(length, order, document, start)``; ``order`` makes ties and
    repeated documents come out the same on every attempt.
    """

    def __init__(self, windows: tuple[int, ...], step_tokens: int, partition: int):
        self.windows, self.step_tokens = windows, step_tokens
        self.base = partition << PARTITION_BITS
        self.pool: list[tuple[int, int, int, int]] = []
        self.held = self.order = self.sequences = self.steps = 0
        self.ready: list[tuple[int, list[tuple]]] = []

    def add(self, length: int, document: int, start: int) -> None:
        bisect.insort(self.pool, (length, self.order, document, start))
        self.order += 1
        self.held += length

    def take(self, most: int) -> tuple[int, int, int, int]:
        """The longest piece of at most ``most`` tokens, or a cut of the shortest one."""
        at = bisect.bisect_right(self.pool, (most, self.order, 0, 0)) - 1
        length, order, document, start = self.pool.pop(max(at, 0))
        if length > most:
            bisect.insort(self.pool, (length - most, order, document, start + most))
            length = most
        self.held -= length
        return length, order, document, start

    def window(self) -> tuple[int, list[tuple]]:
        """The size and pieces of one sequence: the longest waiting piece, then what fills its window."""
        longest = min(self.pool[-1][0], self.windows[-1])
        size = self.windows[bisect.bisect_left(self.windows, longest)]
        while size > self.held and size > self.windows[0]:
            size = self.windows[self.windows.index(size) - 1]
        pieces, offset = [], 0
        while offset < size and self.pool:
            length, _, document, start = self.take(size - offset)
            pieces.append((document, start, length, self.base + self.sequences, offset, size))
            offset += length
        self.sequences += 1
        return size, pieces

    def step(self, sequences: list[tuple[int, list[tuple]]]) -> Iterator[tuple]:
        """The pieces of some sequences, with the number of their step."""
        for _, pieces in sequences:
            yield from (piece + (self.base + self.steps,) for piece in pieces)
        self.steps += 1

    def drain(self, keep: int) -> Iterator[tuple]:
        """Whole steps until at most ``keep`` tokens wait for a window; with 0, also the short last step.

        Larger windows come first.  Each size divides those before it, so steps end
        exactly where sequences do.
        """
        while self.pool and self.held > keep:
            self.ready.append(self.window())
        self.ready.sort(key=lambda sequence: -sequence[0])
        step, filled = [], 0
        for sequence in self.ready:
            if step and filled + sequence[0] > self.step_tokens:
                yield from self.step(step)
                step, filled = [], 0
            step.append(sequence)
            filled += sequence[0]
        if not keep:
            yield from self.step(step)
        self.ready = step if keep else []


SCHEMA = ("start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
          "offset long, window_tokens int, step_id long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", windows: tuple[int, ...] = WINDOWS,
                   step_tokens: int = STEP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every document into sequences; one row per piece of a document.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` counts the document's ids before it, ``offset`` is its place in the
    sequence ``sequence_id`` of ``window_tokens`` tokens, and ``step_id`` names the
    training step, whose windows add up to ``step_tokens``.  Each document ends with ``end_id``, so null and empty texts give
    one piece of one token.  Repeated rows are packed once each, null ids are kept,
    an empty table gives no rows, and other columns are not read.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names; executors must be able to read it.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(path)
        packer = Packer(windows, step_tokens, TaskContext.get().partitionId())
        waiting: dict[int, tuple[object, np.ndarray]] = {}
        left: dict[int, int] = {}

        def rows(pieces: Iterator[tuple]) -> pd.DataFrame:
            out = []
            for document, start, length, *place in pieces:
                doc_id, ids = waiting[document]
                out.append((doc_id, start, length, ids[start:start + length].astype("<u4").tobytes(),
                            len(ids), *place))
                left[document] -= length
                if not left[document]:
                    del waiting[document], left[document]
            return pd.DataFrame(out, columns=["key", "start", "length", "token_ids", "doc_tokens",
                                              "sequence_id", "offset", "window_tokens", "step_id"])

        number = 0
        for batch in batches:
            for doc_id, text in zip(batch["key"], batch["text"], strict=True):
                ids = np.append(words.encode(as_text(text)), words.dtype(end_id))
                waiting[number], left[number] = (doc_id, ids), len(ids)
                for start in range(0, len(ids), windows[-1]):
                    packer.add(min(windows[-1], len(ids) - start), number, start)
                number += 1
                if packer.held > BUFFER_TOKENS:
                    yield rows(packer.drain(BUFFER_TOKENS // 2))
        yield rows(packer.drain(0))

    packed = keyed_texts(docs, id_column, text_column).mapInPandas(run, f"key string, {SCHEMA}")
    return restore_key(packed, docs, id_column)
