"""Vectorised word hashing over Arrow text columns, for functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes hashed at once: small enough for the temporary arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18
# Texts handled at once inside one Arrow batch, by total size.
SLICE_BYTES = 2 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _word_values(is_word: Callable[[int], bool]) -> np.ndarray:
    """A hash value for each byte; zero for separators; A-Z count as a-z."""
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    values = mix((lowered + np.uint64(1)) * BASE) | np.uint64(1)
    values[[not is_word(byte) for byte in range(256)]] = 0
    return values


# Words are what stands between ASCII white space.
SPACED_WORDS = _word_values(lambda byte: byte != 32 and not 9 <= byte <= 13)
# Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
ALPHANUMERIC_WORDS = _word_values(lambda byte: byte >= 128 or chr(byte).isalnum())

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= CHUNK_BYTES:
            _powers[int(base)] = table
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray, word_values: np.ndarray) -> np.ndarray:
    """Where words begin in the bytes of texts that lie end to end."""
    in_word = (word_values != 0)[data]
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    first[begins] = in_word[begins]
    return np.flatnonzero(first)


def hash_words(texts: pa.Array, word_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where the words of each text begin and the last end.

    A NULL text has no words. Equal words have equal hashes in every batch and task.
    """
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds, word_values)
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + CHUNK_BYTES, CHUNK_BYTES))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        if low == high:
            continue
        begin, end = starts[low], starts[high] if high < len(starts) else len(data)
        values = word_values[data[begin:end]]
        values *= _power_table(BASE, len(values))[: len(values)]
        at = starts[low:high] - begin
        hashes[low:high] = np.add.reduceat(values, at) * _power_table(BASE_INVERSE, len(values))[at]
    return mix(hashes), np.searchsorted(starts, bounds)


def hash_stems(texts: pa.Array, word_values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the first ``size`` bytes of every longer word; 0 for other words.

    Positions and bounds are those of ``hash_words``.
    """
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds, word_values)
    stems = np.full(len(starts), size, dtype=np.uint64)
    longer = np.ones(len(starts), dtype=bool)
    padded = np.concatenate([data, np.full(size + 1, 32, dtype=np.uint8)])
    ends = bounds[1:][np.searchsorted(bounds, starts, side="right") - 1]
    for step in range(size + 1):
        values = word_values[padded[starts + step]]
        longer &= (values != 0) & (starts + step < ends)
        if step < size:
            stems = stems * BASE + values
    return np.where(longer, mix(stems), np.uint64(0)), np.searchsorted(starts, bounds)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by the position of its first word."""
    count = max(0, len(words) - size + 1)
    runs = np.full(count, size, dtype=np.uint64)
    for step in range(size):
        runs *= BASE
        runs += words[step : step + count]
    return mix(runs)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``size`` bytes of text, so that memory stays bounded."""
    if batch.num_rows == 0:
        return
    _, bounds = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def add_columns(
    df: DataFrame,
    text: str,
    added: str,
    function: Callable[[pa.Array], list[pa.Array]],
    drop_text: bool = False,
) -> DataFrame:
    """Add columns that ``function`` computes from a whole text column, in Arrow batches.

    ``added`` lists the new columns as DDL. They replace columns of the same name.
    ``drop_text`` leaves the text out, for callers that need only what was computed.
    """
    new = StructType.fromDDL(added)
    source = df.drop(*[name for name in new.names if name.lower() != text.lower()])
    kept = source.drop(text) if drop_text else source
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                columns = [piece.column(name) for name in names] + function(piece.column(text))
                yield pa.RecordBatch.from_arrays(columns, names=names + new.names)

    return source.mapInArrow(run, StructType(kept.schema.fields + new.fields))
