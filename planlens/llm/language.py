"""Identifies the language of texts with a linear model over character n-grams.

Features are runs of one to three letters (anything else counts as a space), hashed
to a fixed number of places and weighted by TF-IDF.  The model is a multinomial
logistic regression, trained by follow-the-regularised-leader with an elastic-net
penalty, so most weights are exactly zero.  A temperature fitted on rows kept out of
the training turns its scores into usable probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import COUNTS, counter_rows, packed, summed, unpacked
from .words import blocks, text_bytes

#: Places for hashed n-grams.
PLACES = 1 << 15
UNKNOWN = "und"
#: Bytes of text whose n-grams are found at once; a longer text is a run of its own.
RUN_BYTES = 1 << 19
_KNOWN_CHARACTERS = 0x32400
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case code point of each letter, and 32 for everything else."""
    if not _letters:
        table = np.full(_KNOWN_CHARACTERS + 1, 32, np.uint32)
        for code in range(_KNOWN_CHARACTERS):
            if (letter := chr(code)).isalpha():
                table[code] = ord(lower) if len(lower := letter.lower()) == 1 else code
        _letters.append(table)
    return _letters[0]


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """For each text how often the n-grams of each place occur, or None if it has no letter.

    Texts are taken in runs of about RUN_BYTES, as the arrays of a run are some sixty times its size.  The counts
    of a text fill 256 KB, so callers should not keep those of many texts.
    """
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1, at + 1)
        yield from _run_counts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def _run_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray | None]:
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = _letter_table()[np.minimum(codes, _KNOWN_CHARACTERS)]
    grams = np.empty((3, len(codes)), np.uint16)
    value = codes.copy()
    for n in range(3):
        if n:
            value[:-n] = value[:-n] * np.uint32(0x01000193) + codes[n:]
        grams[n] = (value * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(17)
    letters = np.concatenate([[0], np.cumsum(codes != 32)])[ends]
    for a, b, k in zip(ends[:-1], ends[1:], np.diff(letters), strict=True):
        # Runs that reach into the next text are left out.
        yield sum(np.bincount(grams[n, a:max(b - n, a)], minlength=PLACES) for n in range(3)) if k else None


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for the n-gram counts of one text."""
        return _softmax(self._features(counts) @ self.weights / self.temperature)

    def _features(self, counts: np.ndarray) -> np.ndarray:
        values = np.sqrt(counts) * self.rarity
        return values / max(float(np.sqrt(values @ values)), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(PLACES + 1, np.int64)
    for block in blocks(batches):
        for counts in gram_counts(block.column("text")):
            if counts is not None:
                total[:-1] += counts > 0
                total[-1] += 1
    yield counter_rows(total)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        for k, counts in enumerate(gram_counts(block.column("text"))):
            if counts is None:
                continue
            places = np.flatnonzero(counts)
            edge = np.array([0, len(places)])
            yield pa.RecordBatch.from_arrays(
                [block.column("lang").slice(k, 1), packed(places.astype(np.uint16), edge), packed(counts[places].astype(np.float32), edge)],
                names=["lang", "places", "counts"])


def fit_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, rounds: int = 3, rate: float = 1.0,
               sparse: float = 0.02, smooth: float = 0.02) -> np.ndarray:
    """Weights by follow-the-regularised-leader; ``sparse`` and ``smooth`` are the two parts of the elastic net.

    A row is (class, places, values).
    """
    total, squares = np.zeros((PLACES, classes)), np.zeros((PLACES, classes))

    def weights(z, n):
        return np.where(np.abs(z) > sparse, -(z - np.sign(z) * sparse) / ((1 + np.sqrt(n)) / rate + smooth), 0.0)

    for _ in range(rounds):
        for label, places, values in rows:
            z, n = total[places], squares[places]
            w = weights(z, n)
            miss = _softmax(values @ w)
            miss[label] -= 1
            step = np.outer(values, miss)
            grown = n + step * step
            total[places] = z + step - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[places] = grown
    return weights(total, squares)


def sampled_texts(labelled: DataFrame, sizes: dict[str, int], rows_per_language: int) -> DataFrame:
    """About ``rows_per_language`` different texts of each language, picked by a hash; ``sizes`` has how many there are."""
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / max(n, 1)))]), F.col("lang"))
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["lang", "text"])


def different_texts(labelled: DataFrame) -> dict[str, int]:
    """About how many different texts each language has."""
    return {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}


def train_language_model(labelled: DataFrame, rows_per_language: int = 1500) -> LanguageModel:
    """Learns from rows with ``text`` and ``lang``; rows without a language are ignored.

    N-gram rarity comes from all rows.  Weights are fitted on about ``rows_per_language`` different texts
    of each language, picked by a hash, so memory doesn't depend on the size of the collection or on how often
    a text is repeated; every fifth of them is kept for the temperature.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = different_texts(labelled)
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(PLACES), np.zeros((PLACES, 0)))
    frequency = summed(labelled.select("text").mapInArrow(_document_frequency, COUNTS))
    rarity = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    picked = sampled_texts(labelled, sizes, rows_per_language)
    sample = picked.mapInArrow(_counted, "lang string, places binary, counts binary").toArrow()
    places, values = unpacked(sample["places"], np.uint16), unpacked(sample["counts"], np.float32)
    values = np.sqrt(values) * rarity[places].astype(np.float32)
    ends = np.cumsum(pc.binary_length(sample["places"]).to_numpy() // 2)
    rows = []  # views of the two arrays
    for lang, a, b in zip(sample["lang"].to_pylist(), np.append(0, ends[:-1]) if len(ends) else ends, ends, strict=True):
        values[a:b] /= np.sqrt(values[a:b] @ values[a:b])
        rows.append((languages.index(lang), places[a:b], values[a:b]))
    rows.sort(key=lambda r: (len(r[1]), float(r[2].sum()), r[0]))  # the same model whatever order the rows arrive in
    order = np.random.default_rng(0).permutation(len(rows))
    kept = [rows[k] for k in order[::5]]
    weights = fit_leader([rows[k] for i, k in enumerate(order) if i % 5 or len(rows) < 10], len(languages))
    model = LanguageModel(languages, rarity, weights)
    if kept:
        raw = np.stack([values @ weights[places] for _, places, values in kept])
        truth = np.array([label for label, _, _ in kept])
        candidates = np.geomspace(0.05, 20, 120)
        losses = [-np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in candidates]
        model.temperature = float(candidates[int(np.argmin(losses))])
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and its probability ``score`` to every row, from ``text`` alone.

    Texts without a letter, null texts, and all texts if the model knows no language, get ``und`` and 0.
    Columns of those names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches):
            best, sure = [], []
            for counts in gram_counts(block.column("text")):
                if counts is None or not model.languages:
                    best.append(UNKNOWN)
                    sure.append(0.0)
                else:
                    scores = model.scores(counts)
                    best.append(model.languages[int(scores.argmax())])
                    sure.append(float(scores.max()))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(best, pa.string()), pa.array(sure, pa.float64())],
                                             names=[*names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)
