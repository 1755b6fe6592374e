"""Toxicity by weak supervision.

Many weak voters, words, word stems and writing patterns, say "toxic" or nothing. A generative model of
their votes estimates how often each is right and which of them repeat each other, and turns
the votes on a text into a probability. A linear classifier learns from these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.arrow_text import (
    ALPHANUMERIC_WORDS,
    add_columns,
    hash_stems,
    hash_words,
    slices,
    text_bytes,
)

# Common insults in some languages. They vote together; words that labelled texts show to be
# toxic get votes of their own.
INSULTS = (
    "idiot idiots stupid moron morons loser losers scum trash garbage pathetic worthless disgusting clown dumb "
    "imbecile filth vermin bastard bitch asshole fuck fucking shit kill hate ugly fool crap retard whore "
    "connard connasse salope abruti ordure merde imbécile arschloch scheiße idioten dummkopf abschaum "
    "trottel miststück idiota estúpido estúpida basura mierda cabrón pendejo gilipollas imbécil"
).split()
# Labelled texts to learn from, at most about.
LABELLED_TEXTS = 10_000
MINED_MARKS = 120
# A mark must stand in this many toxic texts, and be this many times as frequent there as elsewhere.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 4.0
# Words can belong together by their first bytes; stems of these lengths are tried, and 0 is the whole word.
STEMS = (0, 4, 5, 6, 7, 8)
# A mark is dense in a text if at least one in so many words has it.
DENSE_WORDS = 150
PATTERNS = ("any_insult", "several_insults", "shouting", "exclaiming")


@dataclass
class ToxicityModel:
    """Marks that vote, as (stem length, hash), and the weights of the linear classifier."""

    marks: list[tuple[int, int]]
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(1 / (1 + np.exp(-(votes(texts, self.marks) @ self.weights + self.bias))))]


def text_marks(texts: pa.Array, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, or for its first bytes, and where the words of each text begin."""
    if stem == 0:
        return hash_words(texts, ALPHANUMERIC_WORDS)
    return hash_stems(texts, ALPHANUMERIC_WORDS, stem)


def mark_counts(texts: pa.Array, marks: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each mark, and its number of words."""
    counts = np.zeros((len(texts), len(marks)))
    words = np.zeros(len(texts))
    for stem in sorted({0, *(stem for stem, _ in marks)}):
        columns = np.array([at for at, mark in enumerate(marks) if mark[0] == stem], dtype=np.int64)
        hashes, bounds = text_marks(texts, stem)
        if stem == 0:
            words = np.diff(bounds)
        if len(columns):
            known = np.array([marks[at][1] for at in columns], dtype=np.uint64)
            order = np.argsort(known)
            at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
            hits = np.flatnonzero(known[order][at] == hashes)
            np.add.at(counts, (np.searchsorted(bounds, hits, side="right") - 1, columns[order[at[hits]]]), 1)
    return counts, words


def votes(texts: pa.Array, marks: list[tuple[int, int]]) -> np.ndarray:
    """A row for each text: 1 where a voter says toxic.

    Each mark has two voters: one asks whether the text has it, the other whether it is dense.
    The voters of ``PATTERNS`` follow.
    """
    insults, _ = hash_words(pa.array(INSULTS), ALPHANUMERIC_WORDS)
    own = [(0, int(word)) for word in insults]
    counts, words = mark_counts(texts, list(dict.fromkeys([*marks, *own])))
    columns = {mark: at for at, mark in enumerate(dict.fromkeys([*marks, *own]))}
    insulting = counts[:, [columns[mark] for mark in own]].sum(axis=1)
    data, begins = text_bytes(texts)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[begins]) / np.maximum(np.diff(begins), 1)

    patterns = [insulting >= 1, insulting >= 2, share((data >= 65) & (data <= 90)) > 0.4, share(data == 33) > 0.02]
    marked = counts[:, : len(marks)]
    dense = (marked > 0) & (marked * DENSE_WORDS >= words[:, None])
    return np.column_stack([marked > 0, dense, *patterns]).astype(np.float64)


def mine_marks(labelled: DataFrame) -> list[tuple[int, int]]:
    """Words and stems much more frequent in toxic than in other texts, by number of different texts."""

    def marks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                for stem in STEMS:
                    hashes, bounds = text_marks(piece.column("text"), stem)
                    found = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("toxic"), pa.array([stem] * len(found), pa.int32()), pa.array(found, pa.list_(pa.int64()))],
                        ["toxic", "stem", "marks"],
                    )

    texts = labelled.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = labelled.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    if not sizes["bad"] or sizes["bad"] == sizes["all"]:
        return []
    usual = sizes["bad"] / (sizes["all"] - sizes["bad"])
    counts = (
        texts.mapInArrow(marks_of, "toxic int, stem int, marks array<long>")
        .select("toxic", "stem", F.explode("marks").alias("mark"))
        .filter(F.col("mark") != 0)
        .groupBy("stem", "mark")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    lift = F.col("bad") / (F.col("good") + 0.5) / usual
    best = counts.filter((F.col("bad") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
    best = best.orderBy(F.desc(F.col("bad") * F.log(lift)), "stem", "mark").limit(MINED_MARKS)
    return [(row["stem"], row["mark"] % (1 << 64)) for row in best.collect()]


def label_model(voted: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The probability of "toxic" for each row of votes.

    Each voter fires at one rate on toxic rows and at another on the rest. Both rates and the
    hidden truth are estimated in turns; the human labels take part as one more voter that
    is right in 19 of 20 cases. Voters that fire together beyond what the truth explains
    repeat each other, and share their weight.
    """
    labelled = np.where(labels > 0, np.log(19), -np.log(19))
    truth = np.where(labels > 0, 0.95, 0.05)
    shares = np.ones(voted.shape[1])
    for _ in range(rounds):
        weights = np.stack([truth, 1 - truth])
        rates = (weights @ voted + [[1.0], [0.5]]) / (weights.sum(axis=1, keepdims=True) + 20)
        residual = voted - truth[:, None] * rates[0] - (1 - truth)[:, None] * rates[1]
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        correlation = (residual.T @ residual) / len(voted) / spread / spread[:, None]
        shares = 1 / np.maximum(np.clip(correlation, 0, 1).sum(axis=1), 1)
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        prior = np.log(truth.mean() / (1 - truth.mean()))
        odds = prior + labelled + voted @ (shares * fires) + (1 - voted) @ (shares * silent)
        truth = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-6, 1 - 1e-6)
    return truth


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 0.3, rounds: int = 30) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the last weight is the bias."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = penalty * np.eye(design.shape[1])
    ridge[-1, -1] = 1e-6
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (guess - targets) + ridge @ weights
        curve = (design * (guess * (1 - guess) + 1e-6)[:, None]).T @ design + ridge
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity_model(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from labelled texts; rows without text or label teach nothing.

    ``labelled`` should hold about ``LABELLED_TEXTS`` rows at most (see ``sample_labels``):
    their votes, a few hundred bytes each, are gathered on the driver.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic")).dropna()
    marks = mine_marks(known)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = np.packbits(votes(piece.column("text"), marks).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in rows]), piece.column("toxic").cast(pa.int32())], ["votes", "toxic"]
                )

    rows = known.mapInArrow(vote, "votes binary, toxic int").toPandas()
    count = 2 * len(marks) + len(PATTERNS)
    if rows.empty:
        return ToxicityModel(marks, np.zeros(count), -3.0)
    packed = np.frombuffer(b"".join(rows["votes"]), dtype=np.uint8).reshape(len(rows), -1)
    voted = np.unpackbits(packed, axis=1)[:, :count].astype(np.float64)
    weights = fit_linear(voted, label_model(voted, rows["toxic"].to_numpy()))
    return ToxicityModel(marks, weights[:-1], float(weights[-1]))


def sample_labels(labels: DataFrame, key: str, limit: int = LABELLED_TEXTS) -> DataFrame:
    """About ``limit`` labels, chosen evenly by a hash of their key; all of them if there are fewer."""
    share = min(1.0, limit / max(labels.count(), 1))
    return labels.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """Add score: how likely a text is toxic, 0 to 1, judged by its whole text.

    NULL and empty texts get the score of a text without any vote. A column score is replaced.
    """
    return add_columns(docs, text, "score double", model.predict, drop_text=drop_text)
