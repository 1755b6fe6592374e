"""Language identification by error-correcting output codes.

Each language has a codeword. For every bit of it, a linear classifier over letter n-grams
tells the languages that have the bit set from the others. The language whose codeword
loses least against all answers wins, so a few wrong answers do no harm; if another
language loses hardly more, the text is ambiguous.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.arrow_text import add_columns, slices, text_bytes

UNDETERMINED = "und"
FEATURES = 1 << 14
# Labelled texts from which n-grams are counted, about; the rest adds nothing to their frequencies.
TRAINING_TEXTS = 20_000
# N-grams of a text that count as independent evidence at most.
EVIDENCE = 40.0

_LETTERS = np.array(
    [byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 else 32 for byte in range(256)],
    dtype=np.uint32,
)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of three letters or fewer at word ends, and where those of each text begin.

    Everything that is not a letter counts as one space; n-grams of spaces alone are left out.
    """
    data, bounds = text_bytes(texts)
    letters = np.concatenate([_LETTERS[data], np.full(2, 32, dtype=np.uint32)])
    grams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    ends = bounds[1:][np.diff(bounds) > 0]
    crossing = np.zeros(len(grams), dtype=bool)
    crossing[ends - 1] = True
    crossing[np.maximum(ends - 2, 0)] = True
    keep = ~crossing & (letters[1:-1] != 32)
    places = np.concatenate([[0], np.cumsum(keep)])
    hashed = (grams[keep] * np.uint32(2654435761)) >> np.uint32(32 - int(math.log2(FEATURES)))
    return hashed.astype(np.int64), places[bounds]


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A matrix of -1 and 1 with one row for each class and rows that differ in many places.

    Up to five classes get every way to part them in two; more get the best of many random codes.
    """
    if classes <= 5:
        ways = itertools.product([-1, 1], repeat=max(classes - 1, 0))
        columns = [(1, *way) for way in ways if -1 in way] or [(1,) * classes]
        return np.array(columns, dtype=np.float64).T
    random = np.random.default_rng(seed)
    bits = math.ceil(10 * math.log2(classes))
    codes = (random.choice([-1.0, 1.0], size=(classes, bits)) for _ in range(200))

    def closest(code: np.ndarray) -> float:
        return np.max(code @ code.T - 2 * bits * np.eye(classes))

    return min((code for code in codes if (abs(code.sum(axis=0)) < classes).all()), key=closest)


@dataclass
class LanguageModel:
    """Languages, their codewords and the n-gram weights of the classifier of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Language, probability-like score and whether a second language fits nearly as well."""
        if not self.languages:
            none = np.zeros(len(texts))
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(none), pa.array(none == 0)]
        features, bounds = ngram_features(texts)
        counts = np.diff(bounds)
        answers = np.zeros((len(texts), self.codes.shape[1]))
        filled = np.flatnonzero(counts)
        for bit in range(self.codes.shape[1]):
            if len(filled):
                answers[filled, bit] = np.add.reduceat(self.weights[bit][features], bounds[filled])
        answers *= (np.minimum(counts, EVIDENCE) / np.maximum(counts, 1))[:, None]
        # The loss of a codeword falls where an answer agrees with its bit, and weighs sure answers more.
        losses = np.logaddexp(0, -answers[:, None, :] * self.codes[None, :, :]).mean(axis=2)
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        likely /= likely.sum(axis=1, keepdims=True)
        best = likely.argmax(axis=1)
        score = likely[np.arange(len(texts)), best]
        second = np.sort(np.concatenate([likely, np.zeros((len(texts), 1))], axis=1), axis=1)[:, -2]
        names = pa.array(self.languages, pa.string()).take(pa.array(best))
        return [names, pa.array(score), pa.array(score < 1.2 * second)]


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from texts of known language; rows without text or language teach nothing.

    Without any such row, all texts are undetermined.

    About ``TRAINING_TEXTS`` rows are used, chosen evenly by a hash of their text, so that the
    model is the same in every run.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rows = known.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in rows)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, FEATURES)))
    # Each language gets an equal part, so that rare ones are learned as well.
    part = TRAINING_TEXTS / len(languages)
    share = F.element_at(
        F.create_map(*[F.lit(x) for row in rows for x in (row["lang"], min(1.0, part / row["count"]))]), F.col("lang")
    )
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), FEATURES))
        for batch in batches:
            for piece in slices(batch, "text"):
                features, bounds = ngram_features(piece.column("text"))
                classes = np.searchsorted(languages, piece.column("lang").to_pylist())
                index = np.repeat(classes, np.diff(bounds)) * FEATURES + features
                totals += np.bincount(index, minlength=totals.size).reshape(totals.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array([row.tobytes() for row in totals], pa.binary())],
            ["lang", "counts"],
        )

    totals = np.zeros((len(languages), FEATURES))
    # The sample is of fixed size: a few tasks hold it, and their counts are all the driver gets.
    for row in sample.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[languages.index(row["lang"])] += np.frombuffer(row["counts"])
    rates = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = [
        np.log(rates[bits > 0].mean(axis=0)) - np.log(rates[bits < 0].mean(axis=0)) if (bits < 0).any() else rates[0] * 0
        for bits in codes.T
    ]
    return LanguageModel(languages, codes, np.array(weights))


def has_letters(text: str = "text") -> Column:
    """Whether a text holds a letter of any alphabet; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to each document, judged by its whole text.

    Texts that are NULL or hold no letter get ``und``, score 0 and ambiguous true. Columns
    of these names are replaced.
    """
    found = add_columns(
        docs.withColumn("has_letters", has_letters(text)),
        text,
        "lang_pred string, score double, ambiguous boolean",
        model.predict,
        drop_text=drop_text,
    )
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("has_letters"), F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(F.col("has_letters"), F.col("score")).otherwise(0.0),
            "ambiguous": ~F.col("has_letters") | F.col("ambiguous"),
        }
    ).drop("has_letters")
