"""Secrets in text: fixed patterns, and a character convolutional network for the rest.

The patterns find assignments, access keys and long hex strings.  Every other token of
eight characters and more is a candidate, whether or not it has a digit.  A small network
reads it with the text around it; long ones are read in overlapping windows to their end.

The network learns from labelled findings: what the patterns find against ordinary tokens,
those beside a secret among them.  Known secrets are also shown in other surroundings and
as random strings, since other secrets look different.  Scores are then calibrated on all findings of
the corpus that the network was not trained on, and the threshold is the highest that
still finds the wanted share of the known secrets, but no higher than even odds.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staylake.llm.convolution import ByteNetwork
from staylake.llm.graph import stored
from staylake.llm.text import LOWER, as_text, chunks, encoded, keyed_texts, restore_key

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 8

# Tables that show in one pass whether a text can match at all, and which characters tokens have.
KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
HEX_TABLE = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
TOKEN_TABLE = np.array([c < 128 and (chr(c).isalnum() or chr(c) in "+/_=-") for c in range(256)])

# The network sees this many characters before a candidate, of it, and after it.
BEFORE, INSIDE, AFTER = 16, 48, 8
WIDTH = BEFORE + INSIDE + AFTER
# Characters around a candidate are told from its own by this bit.
AROUND = np.uint8(128)
ORDINARY, SECRET, BESIDE, UNUSUAL = KIND_NUMBERS = range(4)
# Words that often stand near secrets, and common long words: ordinary in any corpus, even if it has few of them.
WORDS = ("credential credentials authentication authorization configuration certificate username connection database password "
         "passwords encrypted environment variable repository deployment production development application information "
         "government international performance technology management department university education different available "
         "something following community important experience including questions understand themselves association "
         "communication organization particularly responsibility relationship opportunity characteristics")
# Odds are counted in bins of this width.
BIN = 0.1


def pattern_spans(text: str, values: bool = False) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of what the fixed patterns find, in order.

    With ``values``, an assignment starts where its value does.
    """
    data, spans = encoded(text), []
    if any(k in data.translate(LOWER) for k in KEYWORDS):
        spans += [(m.start(2 if values else 0), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in data:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"x" * 32 in data.translate(HEX_TABLE):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


@dataclass
class Candidates:
    """All tokens of some texts that no pattern covers, or that lie in the value of one.

    ``text``, ``start`` and ``end`` say where they are, ``kind`` whether they are
    part of a known secret, beside one, an ordinary word or anything else.  ``views`` are what the network reads, at least
    one of each token, and ``owner`` names its token.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    owner: np.ndarray
    views: np.ndarray


def _marked(length: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """How many marked places come before each place, if those of ``spans`` are marked."""
    turns = np.zeros(length + 1, dtype=np.int32)
    for start, end in spans:
        turns[start] += 1
        turns[end] -= 1
    return np.concatenate([[0], np.cumsum(np.cumsum(turns[:-1]) > 0)])


def candidates(texts: list[str], spans: list[list[tuple[int, int, int]]], values: list[list[tuple[int, int, int]]]) -> Candidates:
    """The candidates in ``texts``, whose patterns cover ``spans`` and have their secrets in ``values``."""
    gap = b"\0" * (WIDTH + 1)
    parts = [t.encode("ascii", "replace") for t in texts]  # a byte for each character
    data = np.frombuffer(gap + gap.join(parts) + gap, dtype=np.uint8)
    first = len(gap) + np.cumsum([0, *(len(p) + len(gap) for p in parts)])[:-1]
    turns = np.flatnonzero(np.diff(TOKEN_TABLE[data])) + 1
    start, end = turns[::2], turns[1::2]
    covered, secret = (_marked(len(data), [(first[i] + a, first[i] + b) for i, found in enumerate(every) for a, _, b in found])
                       for every in (spans, values))
    known = secret[end] > secret[start]
    kept = (end - start >= SHORTEST) & (known | (covered[end] == covered[start]))
    start, end, known = start[kept], end[kept], known[kept]
    beside = secret[np.minimum(end + AFTER, len(data))] > secret[start - BEFORE]
    # One window for each half of INSIDE that a token goes on after the first window.
    windows = 1 + np.maximum(-(-(end - start - INSIDE) // (INSIDE // 2)), 0)
    owner = np.repeat(np.arange(len(start)), windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = start[owner] + number * (INSIDE // 2)
    stop = np.minimum(at + INSIDE, end[owner])
    inside = at[:, None] + np.arange(INSIDE)
    views = np.concatenate([data[at[:, None] + np.arange(-BEFORE, 0)] | AROUND, np.where(inside < stop[:, None], data[np.minimum(inside, len(data) - 1)], 0),
                            data[stop[:, None] + np.arange(AFTER)] | AROUND], axis=1)
    text = np.searchsorted(first, start, side="right") - 1
    base = first[text] if len(text) else text
    other = np.concatenate([[0], np.cumsum((data < ord("a")) | (data > ord("z")))])
    kind = np.select([known, beside, other[end] > other[start + 1]], [SECRET, BESIDE, UNUSUAL], ORDINARY)
    return Candidates(text, start - base, end - base, kind, owner, views)


@dataclass
class SecretNetwork:
    """A byte network over candidates with a calibrating shift and a threshold.

    Texts are read by looking up and adding instead of multiplying: ``tables`` hold what
    each pair of letters, or a last single one, adds to the answers of each filter.
    """

    net: ByteNetwork
    shift: float = 0.0
    threshold: float = 0.5

    @cached_property
    def tables(self) -> list[list[np.ndarray]]:
        size, found = self.net.letters.shape[1], []
        for filters in self.net.filters:
            single = [self.net.letters @ filters[i:i + size] for i in range(0, len(filters), size)]
            pairs = [(a[:, None] + b[None]).reshape(-1, a.shape[1]) for a, b in zip(single[:-1:2], single[1::2], strict=True)]
            found.append([*pairs, single[-1]])
        return found

    def odds(self, views: np.ndarray) -> np.ndarray:
        """Uncalibrated log odds that what is seen in each view is a secret."""
        out = np.empty(len(views), dtype=np.float32)
        # Filters are at most five wide: five zeros after a short candidate say as much as forty.
        brief = views[:, BEFORE + 11] == 0
        cut = np.r_[:BEFORE + 16, BEFORE + INSIDE:WIDTH]
        for rows, columns in ((np.flatnonzero(brief), cut), (np.flatnonzero(~brief), np.arange(WIDTH))):
            for at in range(0, len(rows), 256):
                out[rows[at:at + 256]] = self._read(views[rows[at:at + 256]][:, columns])
        return out

    def _read(self, views: np.ndarray) -> np.ndarray:
        single, pooled = views.T.astype(np.intp), []
        pairs = single[:-1] * 256 + single[1:]
        for *tables, last in self.tables:
            width = 2 * len(tables) + 1
            places = len(single) - width + 1
            answers = np.take(last, single[width - 1:], axis=0)
            for i, table in enumerate(tables):
                answers += np.take(table, pairs[2 * i:2 * i + places], axis=0)
            pooled.append(np.maximum(answers.max(axis=0), 0))
        weights = self.net.out[:, 1] - self.net.out[:, 0]
        return np.concatenate(pooled, axis=1) @ weights[:-1] + weights[-1]

    def score(self, found: Candidates) -> np.ndarray:
        """Calibrated probabilities that candidates are secrets: the highest of each token's windows."""
        odds = np.full(len(found.start), -np.inf)
        np.maximum.at(odds, found.owner, self.odds(found.views))
        return 1 / (1 + np.exp(-np.clip(odds + self.shift, -30, 30)))

    def calibrate(self, bins: np.ndarray, ordinary: np.ndarray, secret: np.ndarray, recall: float) -> None:
        """Shift odds to the share of secrets, and set the threshold, from the numbers of findings in bins of odds."""
        odds, total = (bins + 0.5) * BIN, ordinary + secret
        low, high = -60.0, 60.0
        for _ in range(60):
            self.shift = (low + high) / 2
            expected = (total / (1 + np.exp(-np.clip(odds + self.shift, -500, 500)))).sum()
            low, high = (low, self.shift) if expected > secret.sum() else (self.shift, high)
        order = np.argsort(-bins)
        enough = np.searchsorted(np.cumsum(secret[order]), recall * secret.sum())
        lowest = bins[order][min(enough, len(bins) - 1)] * BIN + self.shift
        self.threshold = min(0.5, 1 / (1 + np.exp(-np.clip(lowest, -30, 30))))


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[str], list[list[tuple[int, int, int]]]]]:
    """Rows with about a million characters at a time, their texts, and what the patterns find."""
    for batch in batches:
        for part in chunks(batch, "text", 1 << 20):
            texts = [as_text(t) for t in part["text"]]
            yield part, texts, [pattern_spans(t) for t in texts]


def labelled_findings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(kind, hash, view)``: what the network reads of every candidate, by the kind of the candidate."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts, spans in _slices(batches):
            found = candidates(texts, spans, [pattern_spans(t, values=True) if s else [] for t, s in zip(texts, spans, strict=True)])
            views = [v.tobytes() for v in found.views]
            yield pd.DataFrame({"kind": found.kind[found.owner], "hash": [xxh3_64_intdigest(v) >> 1 for v in views], "view": views})

    return docs.select(docs[text_column].cast("string").alias("text")).mapInPandas(run, "kind int, hash long, view binary")


def _lowest(findings: DataFrame, sample: int) -> DataFrame:
    """The ``sample`` distinct findings of each kind with the lowest hashes; neither order nor copies matter."""
    def lowest(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.drop_duplicates(["kind", "hash"]).sort_values("hash").groupby("kind").head(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            best = lowest(batch if best is None else pd.concat([best, batch]))
        if best is not None:
            yield best

    # Stored, since each kind is taken from it in turn.
    found = stored(findings.mapInPandas(run, findings.schema).distinct(), "secret-findings")
    first, *others = [found.where(F.col("kind") == kind).orderBy("hash").limit(sample) for kind in KIND_NUMBERS]
    return reduce(DataFrame.union, others, first)


def _varied(secrets: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Known secrets in the surroundings of other candidates: as they are, and as random strings of two alphabets.

    Otherwise the network would only know secrets behind the words that patterns look for.
    """
    rng, results = np.random.default_rng(0), []
    for letters in (b"", b"abcdefghijklmnopqrstuvwxyz", string.ascii_letters.encode() + string.digits.encode() * 2):
        views = others[rng.integers(0, len(others), len(secrets))].copy()
        inside = secrets[:, BEFORE:BEFORE + INSIDE]
        if letters:
            lengths = rng.integers(10, INSIDE + 1, (len(secrets), 1))
            drawn = np.frombuffer(letters, dtype=np.uint8)[rng.integers(0, len(letters), inside.shape)]
            inside = np.where(np.arange(INSIDE) < lengths, drawn, 0)
        views[:, BEFORE:BEFORE + INSIDE] = inside
        results.append(views)
    return np.concatenate(results)


def train_network(findings: DataFrame, sample: int = 3000, recall: float = 0.98) -> SecretNetwork | None:
    """A network fitted on at most ``sample`` findings of each kind, and calibrated on all others.

    None if there are no known secrets, or nothing else: then there is nothing to learn
    and only the patterns count.
    """
    rows = _lowest(findings, sample).collect()
    kinds = np.array([r["kind"] for r in rows], dtype=np.int64)
    if SECRET not in kinds or (kinds == SECRET).all():
        return None
    views = np.frombuffer(b"".join(bytes(r["view"]) for r in rows), dtype=np.uint8).reshape(-1, WIDTH)
    # The rows with the lowest hashes are trained on, but at least half of few are kept for calibration.
    hashes = np.array([r["hash"] for r in rows], dtype=np.int64)
    limits = {kind: int(np.sort(hashes[kinds == kind])[-1] if (kinds == kind).sum() == sample else np.median(hashes[kinds == kind]))
              for kind in set(kinds.tolist())}
    trained = hashes <= np.array([limits[k] for k in kinds.tolist()])
    words = candidates([WORDS], [[]], [[]]).views
    views, labels = np.concatenate([views[trained], words]), np.append(kinds[trained] == SECRET, np.zeros(len(words))).astype(int)
    varied = _varied(np.resize(views[labels == 1], (1000, WIDTH)), views[labels == 0])
    views, labels = np.concatenate([views, varied]), np.concatenate([labels, np.ones(len(varied), int)])
    share = labels.mean()
    net = SecretNetwork(ByteNetwork.fit(views, labels, np.where(labels, 0.5 / share, 0.5 / (1 - share)), widths=(3, 5)))

    bounds = np.array([limits.get(k, -1) for k in KIND_NUMBERS])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fresh = batch[batch["hash"].to_numpy() > bounds[batch["kind"].to_numpy()]]
            seen = np.frombuffer(b"".join(fresh["view"]), dtype=np.uint8).reshape(-1, WIDTH)
            secret = fresh["kind"].to_numpy() == SECRET
            bins = np.floor(net.odds(seen) / BIN).astype(np.int64)
            yield pd.DataFrame({"bin": bins, "secret": secret}).value_counts().rename("n").reset_index()

    number = lambda wanted: F.sum(F.when(F.col("secret") == wanted, F.col("n")).otherwise(0))
    counts = (findings.mapInPandas(count, "bin long, secret boolean, n long").groupBy("bin")
              .agg(number(False).alias("ordinary"), number(True).alias("secret")).toPandas())
    if counts["secret"].sum() and counts["ordinary"].sum():
        net.calibrate(*(counts[c].to_numpy(dtype=np.int64) for c in ("bin", "ordinary", "secret")), recall)
    return net


def all_spans(texts: list[str], net: SecretNetwork | None) -> list[list[tuple[int, int, int]]]:
    """Spans of the patterns, and of candidates beside them that the network takes for secrets."""
    results = []
    for _, part, spans in _slices([pd.DataFrame({"text": pd.Series(texts, dtype=object)})]):
        if net:
            found = candidates(part, spans, [[]] * len(part))
            for i in np.flatnonzero(net.score(found) >= net.threshold):
                spans[found.text[i]].append((int(found.start[i]), 3, int(found.end[i])))
        results += [sorted(s) for s in spans]
    return results


def find_secrets(docs: DataFrame, net: SecretNetwork | None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, secrets)`` for each document; a secret has its kind, start and end in code points.

    ``kind`` is assign, access or hex for the fixed patterns (which may overlap) and
    model for tokens that only the network finds.  Null and empty texts have none.
    Repeated rows come out as often as they went in, an empty table gives no rows,
    and other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = all_spans([as_text(t) for t in batch["text"]], net)
            yield pd.DataFrame({"key": batch["key"], "secrets": [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]})

    found = keyed_texts(docs, id_column, text_column).mapInPandas(
        run, "key string, secrets array<struct<kind:string,start:long,end:long>>")
    return restore_key(found, docs, id_column)


def redact_secrets(docs: DataFrame, net: SecretNetwork | None, text_column: str = "text",
                   mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mark``; null texts stay null."""
    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        found = all_spans([as_text(t) for t in texts], net)
        return pd.Series([clean(t, s) if s else t for t, s in zip(texts, found, strict=True)], dtype=object)

    return docs.withColumn(text_column, redacted(F.col(text_column).cast("string")))
