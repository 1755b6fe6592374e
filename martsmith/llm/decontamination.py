"""Finding benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words. A document can only contain
a window if it contains each of the window's shingles, so it is enough to look for one: the
shingle that is rarest in the documents. Where a document has it, the window's place is
known; if it fits into the document there, all its words are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.arrow_text import ALPHANUMERIC_WORDS, add_columns, hash_runs, hash_words, slices
from martsmith.sources.tables import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
# Benchmark text searched for in one pass over the documents. A larger benchmark takes several
# passes, so a task's index stays below about 200 MB whatever the benchmark's size.
BLOCK_CHARACTERS = 8_000_000
_BITS = 1 << 22


@dataclass
class Windows:
    """Benchmark windows of one block: their words' hashes, lengths and items."""

    words: list[np.ndarray]
    items: np.ndarray
    names: list[str | None]

    def shingles(self) -> list[np.ndarray]:
        """The shingles of each window; a window shorter than a shingle is one shingle."""
        return [hash_runs(words, min(len(words), SHINGLE_WORDS)) for words in self.words]


def item_windows(names: list[str | None], texts: list[str | None], window: int) -> Windows:
    """Cut items into windows; an item with fewer words than a window is one window."""
    hashes, bounds = hash_words(pa.array(texts, pa.large_string()), ALPHANUMERIC_WORDS)
    words, items = [], []
    for item, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        size = min(window, high - low)
        starts = range(low, high - size + 1) if size else ()
        words += [hashes[start : start + size] for start in starts]
        items += [item] * len(starts)
    return Windows(words, np.array(items, dtype=np.int64), names)


class ShingleIndex:
    """Finds the places of known shingles in a run of words."""

    def __init__(self, sizes: np.ndarray, shingles: np.ndarray):
        self.by_size = {}
        for size in np.unique(sizes):
            known = np.unique(shingles[sizes == size])
            bits = np.zeros(_BITS, dtype=bool)
            bits[known & np.uint64(_BITS - 1)] = True
            self.by_size[int(size)] = known, bits

    def places(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shingle size: where known shingles begin, and which they are."""
        for size, (known, bits) in self.by_size.items():
            runs = hash_runs(words, size)
            at = np.flatnonzero(bits[runs & np.uint64(_BITS - 1)])
            found = np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)
            exact = known[found] == runs[at]
            yield size, at[exact], runs[at[exact]]


def shingle_counts(docs: DataFrame, text: str, index: ShingleIndex) -> dict[int, int]:
    """How often each shingle of the index occurs in all documents.

    Tasks count first, so the shuffle carries a row for each task and shingle at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            for piece in slices(batch, text):
                words, _ = hash_words(piece.column(text), ALPHANUMERIC_WORDS)
                for _, _, shingles in index.places(words):
                    for shingle, times in zip(*np.unique(shingles, return_counts=True), strict=True):
                        seen[int(shingle)] = seen.get(int(shingle), 0) + int(times)
        keys = np.array(list(seen), dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(seen.values()), pa.int64())], ["shingle", "n"])

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {row["shingle"] % (1 << 64): row["n"] for row in counts.collect()}


class WindowSearch:
    """Finds all windows of one benchmark block, each by its rarest shingle."""

    def __init__(self, windows: Windows, counts: dict[int, int]):
        self.names = windows.names
        self.items = windows.items
        self.lengths = np.array([len(words) for words in windows.words], dtype=np.int64)
        self.words = np.zeros((len(windows.words), max(self.lengths, default=0)), dtype=np.uint64)
        self.offsets = np.zeros(len(windows.words), dtype=np.int64)
        rarest = np.zeros(len(windows.words), dtype=np.uint64)
        for window, (words, shingles) in enumerate(zip(windows.words, windows.shingles(), strict=True)):
            self.words[window, : len(words)] = words
            offset = min(range(len(shingles)), key=lambda at: (counts.get(int(shingles[at]), 0), at))
            self.offsets[window], rarest[window] = offset, shingles[offset]
        self.index = ShingleIndex(np.minimum(self.lengths, SHINGLE_WORDS), rarest)
        self.order = np.lexsort((rarest, np.minimum(self.lengths, SHINGLE_WORDS)))
        self.rarest = rarest
        self.sizes = np.minimum(self.lengths, SHINGLE_WORDS)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of every window that occurs inside one document."""
        starts, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for size, at, shingles in self.index.places(words):
            windows = self.order[self.sizes[self.order] == size]
            low = np.searchsorted(self.rarest[windows], shingles, side="left")
            many = np.searchsorted(self.rarest[windows], shingles, side="right") - low
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            window = windows[np.repeat(low, many) + step]
            at = np.repeat(at, many)
            doc = np.searchsorted(bounds, at, side="right") - 1
            start = at - self.offsets[window]
            fits = (start >= bounds[doc]) & (start + self.lengths[window] <= bounds[doc + 1])
            start, window = start[fits], window[fits]
            same = np.ones(len(start), dtype=bool)
            for place in range(self.words.shape[1]):
                inside = place < self.lengths[window]
                same &= ~inside | (words[np.minimum(start + place, len(words) - 1)] == self.words[window, place])
            starts.append(start[same])
            found.append(window[same])
        return np.concatenate(starts), np.concatenate(found)


def _matches(search: WindowSearch, texts: pa.Array) -> list[pa.Array]:
    """For each text: its number of words, the runs of words inside windows, and the items found."""
    words, bounds = hash_words(texts, ALPHANUMERIC_WORDS)
    start, window = search.find(words, bounds)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + search.lengths[window], -1)
    hit = np.cumsum(change)[:-1] > 0
    inside = np.concatenate([[0], np.cumsum(hit)])
    doc = np.searchsorted(bounds, start, side="right") - 1
    pairs = np.unique(np.stack([doc, search.items[window]]), axis=1) if len(start) else np.zeros((2, 0), np.int64)
    items = [[] for _ in range(len(texts))]
    for row, item in pairs.T:
        if search.names[item] is not None:
            items[row].append(search.names[item])
    positions = [
        np.flatnonzero(hit[low:high]) if inside[high] > inside[low] else []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    return [
        pa.array(np.diff(bounds), pa.int64()),
        pa.array(positions, pa.list_(pa.int32())),
        pa.array(items, pa.list_(pa.string())),
    ]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    drop_text: bool = False,
) -> DataFrame:
    """Mark the words of each document that lie inside a benchmark passage.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    Added columns: n_words, n_hit (words inside any occurrence of any window) and item_keys
    (sorted distinct keys, as strings, of the items with a window in the document). They
    replace columns of these names; ``drop_text`` leaves the text out of the result.

    NULL and empty texts have no words and no hits. Items without words have no window.
    Items without a key hit words but are not listed. An empty benchmark hits nothing.
    """
    total = items.agg(F.coalesce(F.sum(F.length(item_text)), F.lit(0)).alias("n")).first()["n"]
    blocks = max(1, math.ceil(total / BLOCK_CHARACTERS))
    block_of = F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks))
    named = items.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).alias("item"), block_of.alias("b"))
    found = docs.drop("n_words", "n_hit", "item_keys", "hit_words")
    source = found
    for block in range(blocks):
        rows = named.filter(F.col("b") == block).select("name", "item").distinct().collect()
        windows = item_windows([row["name"] for row in rows], [row["item"] for row in rows], window)
        shingles = windows.shingles()
        sizes = np.array([min(len(w), SHINGLE_WORDS) for w in windows.words], dtype=np.int64)
        every = np.concatenate([*shingles, np.zeros(0, dtype=np.uint64)])
        index = ShingleIndex(np.repeat(sizes, [len(s) for s in shingles]), every)
        search = WindowSearch(windows, shingle_counts(source, text, index) if len(every) else {})
        last = block == blocks - 1
        names = ("n_words", f"hit_words_{block}", f"item_keys_{block}")
        found = add_columns(
            found,
            text,
            f"{names[0]} long, {names[1]} array<int>, {names[2]} array<string>",
            lambda texts, search=search: _matches(search, texts),
            drop_text=drop_text and last,
        )
        found = found if last else materialize(found)
    hits = [f"hit_words_{block}" for block in range(blocks)]
    keys = [f"item_keys_{block}" for block in range(blocks)]
    return found.withColumns(
        {
            "n_hit": F.size(hits[0] if blocks == 1 else F.array_distinct(F.concat(*hits))).cast("long"),
            "item_keys": F.array_sort(F.array_distinct(F.concat(*keys))),
        }
    ).drop(*hits, *keys)


def is_contaminated(least_share: float = 0.05):
    """Whether benchmark passages make up at least this share of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words"))
