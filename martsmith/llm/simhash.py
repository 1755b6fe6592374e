"""SimHash fingerprints and the search for fingerprints that differ in few bits.

All terms of a text are hashed, and every hash votes on every bit of the fingerprint, with
the weight of its term. Texts that share most of their terms get fingerprints that differ
in few bits. Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64


def text_key(text: Column) -> Column:
    """The key under which ``fingerprints`` returns the fingerprint of a text. A NULL text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """The 64-bit SimHash of each distinct text: text_key, fingerprint (a long).

    Terms are pairs of neighbouring words (runs without white space, any case); a pair weighs
    as much as its first word is long, up to 16, since long words tell texts apart better.
    A bit is set if the terms that vote for it outweigh those against it. So copies of a text,
    which multiply all votes alike, are counted under one key, and each task sums up the
    votes of its terms before anything is shuffled.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    split = texts.select(text_key(F.col(text)).alias("text_key"), words.alias("word"))
    followers = F.slice("word", F.lit(2), F.size("word")).alias("follower")
    terms = split.select("text_key", F.inline(F.arrays_zip("word", followers))).select(
        "text_key",
        F.xxhash64("word", "follower").alias("hash"),
        F.least(F.length("word") + 1, F.lit(16)).cast("long").alias("weight"),
    )
    votes = terms.groupBy("text_key").agg(
        F.sum("weight").alias("all"),
        *[F.sum(F.shiftright("hash", bit).bitwiseAND(F.lit(1)) * F.col("weight")).alias(f"bit{bit}") for bit in range(BITS)],
    )
    result = F.lit(0).cast("long")
    for bit in range(BITS):
        won = 2 * F.col(f"bit{bit}") > F.col("all")
        result = result.bitwiseOR(F.when(won, F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(0))
    return votes.select("text_key", result.alias("fingerprint"))


def as_text(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), BITS // 4, "0"))


def distance(left: Column, right: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def likeness(left: Column, right: Column) -> Column:
    """Share of bits that two fingerprints have in common."""
    return 1 - distance(left, right) / BITS


def _block_keys(value: Column, radius: int) -> Column:
    """Keys of one fingerprint in all block tables.

    The bits are cut into ``radius + 2`` blocks. Fingerprints that differ in at most ``radius``
    bits agree in two blocks at least, so a table for each pair of blocks finds them all.
    """
    blocks = radius + 2
    edges = [round(block * BITS / blocks) for block in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]
    keys = []
    for table, (one, other) in enumerate(itertools.combinations(masks, 2)):
        mask = one | other
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        keys.append(F.struct(F.lit(table).alias("table"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints at a distance of at most ``radius``.

    Both inputs need a column ``fingerprint``. The result has query, match and distance, one
    row for each pair of values; join it to both inputs to get documents. Equal fingerprints,
    such as those of copies, are one value here, so a large group of copies adds no pairs.
    NULL fingerprints match nothing. ``radius`` may be 0 to 14.
    """
    if not 0 <= radius <= 14:
        raise ValueError("radius must be from 0 to 14")
    keyed = [
        df.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.explode(_block_keys(F.col(name), radius)).alias("key"))
        for df, name in ((queries, "query"), (corpus, "match"))
    ]
    return (
        keyed[0]
        .join(keyed[1], "key")
        .withColumn("distance", distance(F.col("query"), F.col("match")))
        .filter(F.col("distance").between(1, radius))
        .select("query", "match", "distance")
        .distinct()
    )
