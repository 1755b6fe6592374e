"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Both token rows of a text are cut where tokens of either end at the same byte. Tokens inside one
such group are linked. How many texts hold a link tells which token of one vocabulary stands for
which of the other.

A token ends where the bytes of all tokens up to it end, since the tokens of a text spell it byte
by byte; that is checked. The libraries' own spans count characters, which several tokens may share.

A single space between other characters is such a cut in both tokenizers, if their definitions
say so. Texts are then aligned piece by piece, and a piece that was seen before costs one look-up.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import pathlib
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.arrow_text import slices
from martsmith.sources.tables import new_work_folder

# Pieces that a task remembers; beyond that it keeps the half used most, so its memory stays bounded.
KNOWN_PIECES = 250_000
# Pieces given to the tokenizers at once; what these return is the largest object in a task.
PIECES_AT_ONCE = 8_192
# Bytes of text aligned at once.
TEXT_BYTES = 1 << 18
SPACE = "▁"
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are moved past 255.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(moved)}


def _flat(rows: Iterable[Sequence[int]], sizes: np.ndarray) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int64, int(sizes.sum()))


def _inside(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each begin on, as many as its size says."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Vocabulary:
    """The bytes of each token, end to end, and its number as text after each separator."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.after = {mark: np.array([f"{mark}{number}" for number in range(len(tokens))], dtype=object) for mark in (",", ";", "|")}

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_inside(self.begins[ids], self.sizes[ids])]


class Tokens:
    """The tokens of many pieces of text, end to end: their ids and their pieces."""

    def __init__(self, vocabulary: Vocabulary, ids: list[list[int]]):
        self.vocabulary = vocabulary
        self.counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = _flat(ids, self.counts)
        self.piece = np.repeat(np.arange(len(ids)), self.counts)

    def keep(self, pieces: np.ndarray) -> None:
        kept = pieces[self.piece]
        self.ids, self.piece = self.ids[kept], self.piece[kept]
        self.counts = np.where(pieces, self.counts, 0)

    def bytes_of_pieces(self) -> np.ndarray:
        sizes = self.vocabulary.sizes[self.ids]
        return np.bincount(self.piece, weights=sizes, minlength=len(self.counts)).astype(np.int64)

    def ends(self) -> np.ndarray:
        """The byte after each token, counted over all pieces."""
        return np.cumsum(self.vocabulary.sizes[self.ids])


class Aligner:
    """Aligns texts between a byte-level tokenizer (a) and a sentencepiece model (b)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tokenizers

        # Spark's tasks use all cores already; more threads in each only wait for one another.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = tokenizers.Tokenizer.from_buffer(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        characters = byte_of_character()
        entries = [self.a.id_to_token(number) or "" for number in range(max(self.a.get_vocab().values()) + 1)]
        names = [self.b.id_to_piece(number) for number in range(self.b.get_piece_size())]
        self.a_vocabulary = Vocabulary(
            [bytes(characters[c] for c in entry) if all(c in characters for c in entry) else entry.encode() for entry in entries]
        )
        self.b_vocabulary = Vocabulary(
            [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        )
        definition = json.loads(byte_level)
        splitter = definition.get("pre_tokenizer") or {}
        self.cut_at_spaces = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not definition.get("normalizer")
            and not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names)
        )
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = [array("q") for _ in range(5)]  # of each piece: a, b, groups, its first link and how many it has
        self.pairs, self.times = array("q"), array("q")  # of each link
        self.uses = np.zeros(0, dtype=np.int64)

    def forget(self) -> None:
        """Keep only the half of the known pieces that was used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KNOWN_PIECES // 2])
        n_a, n_b, n_groups, begins, links = (np.frombuffer(numbers, np.int64)[kept] for numbers in self.numbers)
        places = _inside(begins, links)
        self.pairs, self.times = (array("q", np.frombuffer(of_link, np.int64)[places].tobytes()) for of_link in (self.pairs, self.times))
        self.numbers = [array("q", values.tobytes()) for values in (n_a, n_b, n_groups, np.cumsum(links) - links, links)]
        names = list(self.known)
        self.known = {names[old]: new for new, old in enumerate(kept)}
        self.groups = [self.groups[old] for old in kept]
        self.uses = np.zeros(len(kept), dtype=np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Align pieces of text that are not known yet. One that its tokens do not spell has no groups."""
        texts = [" " + piece for piece in pieces]
        a = Tokens(self.a_vocabulary, [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        b = Tokens(self.b_vocabulary, self.b.encode(pieces, num_threads=1))
        sizes = np.array([len(text.encode()) for text in texts])
        exact = (a.bytes_of_pieces() == sizes) & (b.bytes_of_pieces() == sizes)
        for tokens in (a, b):
            tokens.keep(exact)
            data = np.frombuffer("".join(compress(texts, exact)).encode(), np.uint8)
            wrong = tokens.vocabulary.spelled(tokens.ids) != data
            exact[np.repeat(np.arange(len(texts)), np.where(exact, sizes, 0))[wrong]] = False
        a.keep(exact)
        b.keep(exact)
        a_ends, b_ends = a.ends(), b.ends()
        cuts = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        piece_of = np.zeros(len(cuts), dtype=np.int64)
        piece_of[a_group] = a.piece
        self._add_groups(a, a_group, b, b_group, piece_of)
        pairs, times, group = _linked(a.ids, a_group, b.ids, b_group, len(self.b_vocabulary.sizes))
        links = np.bincount(piece_of[group], minlength=len(texts))
        begins = len(self.pairs) + np.cumsum(links) - links
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        for numbers, values in zip(self.numbers, (a.counts, b.counts, np.bincount(piece_of, minlength=len(texts)), begins, links), strict=True):
            numbers.frombytes(values.astype(np.int64).tobytes())
        self.pairs.frombytes(pairs.astype(np.int64).tobytes())
        self.times.frombytes(times.astype(np.int64).tobytes())

    def _add_groups(self, a: Tokens, a_group: np.ndarray, b: Tokens, b_group: np.ndarray, piece_of: np.ndarray) -> None:
        """Write each piece's groups as text: those of a, a bar, those of b, and a semicolon between groups."""
        words = np.empty(len(a.ids) + len(b.ids), dtype=object)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        for tokens, group, at, mark in ((a, a_group, place[: len(a.ids)], ";"), (b, b_group, place[len(a.ids) :], "|")):
            first = np.diff(group, prepend=-1) != 0
            words[at] = np.where(first, tokens.vocabulary.after[mark][tokens.ids], tokens.vocabulary.after[","][tokens.ids])
        ends = np.cumsum(a.counts + b.counts).tolist()
        flat = words.tolist()
        self.groups += ["".join(flat[begin:end]) for begin, end in zip([0, *ends], ends, strict=False)]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """For each text: n_a, n_b, n_groups, the groups as text, and links (a, b and how often)."""
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        pieces = [(INNER_SPACE.split(text) if self.cut_at_spaces else [text]) if text else [] for text in texts]
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        for begin in range(0, len(new), PIECES_AT_ONCE):
            self.learn(new[begin : begin + PIECES_AT_ONCE])
        rows = [list(map(self.known.__getitem__, row)) for row in pieces]
        groups = [list(map(self.groups.__getitem__, row)) for row in rows]
        # A text with a piece that its tokens do not spell has no tokens.
        rows = [row if all(found) else [] for row, found in zip(rows, groups, strict=True)]
        joined = ["".join(found)[1:] if found and all(found) else None for found in groups]
        lengths = np.array([len(row) for row in rows], dtype=np.int64)
        at, text_of = _flat(rows, lengths), np.repeat(np.arange(len(rows)), lengths)
        used = np.bincount(at, minlength=len(self.known))
        used[: len(self.uses)] += self.uses
        self.uses = used
        n_a, n_b, n_groups, begins, links = (np.frombuffer(numbers, np.int64)[at] if len(at) else at for numbers in self.numbers)

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(text_of, weights=values, minlength=len(rows)).astype(np.int64))

        places = _inside(begins, links)
        pair, times = (np.frombuffer(numbers, np.int64)[places] if len(places) else places for numbers in (self.pairs, self.times))
        width = len(self.b_vocabulary.sizes)
        all_pairs = len(self.a_vocabulary.sizes) * width
        keys, where = np.unique(np.repeat(text_of, links) * all_pairs + pair, return_inverse=True)
        counts = np.bincount(where, weights=times, minlength=len(keys)).astype(np.int64)
        pair = keys % all_pairs
        borders = np.searchsorted(keys, np.arange(len(rows) + 1) * all_pairs)
        columns = [pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)), pa.array(counts)]
        return {
            "n_a": total(n_a), "n_b": total(n_b), "n_groups": total(n_groups), "groups": pa.array(joined, pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.StructArray.from_arrays(columns, ["a", "b", "times"])),
        }


def _linked(a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The distinct pairs of tokens in each group: pair (a times ``width`` plus b), how often it occurs, and the group.

    Repeated tokens of a group are counted first, so a long row of equal tokens gives one pair.
    """
    a_keys, a_times = np.unique(a_group * (1 << 32) + a_ids, return_counts=True)
    b_keys, b_times = np.unique(b_group * (1 << 32) + b_ids, return_counts=True)
    group = a_keys >> 32
    begins, ends = np.searchsorted(b_keys >> 32, group), np.searchsorted(b_keys >> 32, group, side="right")
    partner, own = _inside(begins, ends - begins), np.repeat(np.arange(len(a_keys)), ends - begins)
    pairs = (a_keys[own] & 0xFFFFFFFF) * width + (b_keys[partner] & 0xFFFFFFFF)
    return pairs, a_times[own] * b_times[partner], group[own]


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """A worker keeps its aligner from one task to the next, with the pieces it knows."""
    return Aligner(byte_level, pieces)


def align_tokens(
    docs: DataFrame, byte_level_path: str, pieces_path: str, key: str = "doc_id", text: str = "text", keep_groups: bool = False
) -> DataFrame:
    """Align each text's tokens: ``key``, n_a, n_b, n_groups, groups_sha256 and links.

    ``byte_level_path`` is a tokenizers file with a byte-level vocabulary (a), ``pieces_path`` a
    sentencepiece model (b). Both see the text after one space and add no tokens of their own.
    links lists the distinct pairs of linked tokens (a, b) and how many times each occurs. The
    digest is of the groups in order, as in ``a1,a2|b1;a3|b2,b3``; ``keep_groups`` adds that
    text as ``groups``. A text that is NULL or empty, or that the tokens of either do not spell
    byte by byte, has no tokens: zeros, no links and an empty digest. One row for each input row.
    """
    models = [pathlib.Path(path).read_bytes() for path in (byte_level_path, pieces_path)]
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    groups = ", groups string" if keep_groups else ""
    schema = f"key {key_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, times: long>>{groups}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models)
        for batch in batches:
            for piece in slices(batch, "text", TEXT_BYTES):
                found = aligner.align(piece.column("text").to_pylist())
                digests = ["" if g is None else hashlib.sha256(g.encode()).hexdigest() for g in found["groups"].to_pylist()]
                columns = [piece.column("key"), found["n_a"], found["n_b"], found["n_groups"], pa.array(digests, pa.string()), found["links"]]
                names = ["key", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
                yield pa.RecordBatch.from_arrays(columns + [found["groups"]] * keep_groups, names + ["groups"] * keep_groups)

    return source.mapInArrow(align, schema).withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair of tokens (a, b), in how many texts it is linked, and whether it is among a's most frequent."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts"))
    most = pairs.groupBy(F.col("a").alias("of")).agg(F.max("texts").alias("most"))
    return pairs.join(most, F.col("a") == F.col("of")).select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))


def score_alignments(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Compare each text's links with the whole corpus.

    Adds n_links, n_best (links that are among the most frequent of their a token) and count_sum
    (over all links, the texts that have the same link) in place of links. The alignments are
    stored first, since the corpus is needed twice. Links and counts then meet by pair, whatever
    their number: how many pairs a corpus has is not bounded, so the counts are not sent to all tasks.
    """
    spark = aligned.sparkSession
    path = new_work_folder(spark, "token-alignment")
    aligned.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    path = new_work_folder(spark, "token-links")
    link_counts(stored).write.parquet(path)
    counts = spark.read.parquet(path)
    scored = stored.select("row_id", F.inline("links")).join(counts.hint("shuffle_hash"), ["a", "b"]).groupBy(F.col("row_id").alias("of")).agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("texts")).alias("count_sum"),
    )
    added = ("n_links", "n_best", "count_sum")
    kept = [c for c in stored.columns if c not in ("row_id", "links")]
    return stored.join(scored, F.col("row_id") == F.col("of"), "left").select(*kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in added])
