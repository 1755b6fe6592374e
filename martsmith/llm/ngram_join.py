"""Groups of similar documents by a blocked sparse product of documents and n-grams.

Two documents are linked if their sets of word n-grams have a Jaccard similarity of at least
three quarters. The number of n-grams two documents share is an entry of the product of the
document by n-gram matrix with its transpose. Most of that product is zero or too small to
matter, and bounds that follow from the sizes alone tell which parts need no computing:

1. Linked documents share n-grams throughout the range of hashes. So a document that shares
   few of its lowest ones with any other document has no links. Blocks of rows pass on the
   columns they use, and columns that meet others count for the documents that use them.
   The few documents left are counted again, with all their n-grams.
2. For the documents left, n-grams are ordered from rare to common. Linked documents then
   share one of their first n-grams, so only such pairs are candidates.
3. Overlaps are counted for candidates in two steps: first each document with the best hub
   among its candidates, then what may still connect groups that are apart. Documents that
   are already connected need no further pair, so a large group of near copies costs a
   number of pairs that grows with its size and not with its square.

Equal sets are one row of the matrix, so exact copies add nothing. No link is lost: every
bound is a necessary condition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.llm.arrow_text import SPACED_WORDS, add_columns, hash_runs, hash_words, mix, slices
from martsmith.operators.graph import connected_components
from martsmith.sources.tables import materialize

NGRAM_WORDS = 5
# Entries of the matrix that one task gathers before it passes them on.
BATCH_ENTRIES = 1_000_000
# Sets of one group that a task compares with as many others, about.
LINK_SETS = 256
_FILTER_BITS = 1 << 24


def ngram_sets(texts: pa.Array, size: int = NGRAM_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram as a whole."""
    words, bounds = hash_words(texts, SPACED_WORDS)
    runs = hash_runs(words, size)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low < size:
            yield hash_runs(words[low:high], high - low) if high > low else runs[:0]
        else:
            found = np.sort(runs[low : high - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]


def _set_key(ngrams: np.ndarray) -> int | None:
    """A number that stands for a whole set; None for the empty one."""
    if not len(ngrams):
        return None
    total = mix(ngrams).sum(dtype=np.uint64) + np.uint64(len(ngrams))
    return int(mix(np.array([total])).view(np.int64)[0])


def _describe(texts: pa.Array) -> list[pa.Array]:
    sets = [(len(ngrams), _set_key(ngrams)) for ngrams in ngram_sets(texts)]
    return [pa.array([n for n, _ in sets], pa.int64()), pa.array([key for _, key in sets], pa.int64())]


def _entries(sets: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """The entries of some rows of the matrix: ngram, set_key, credits.

    An n-gram that several of these documents have is known to be shared: they are credited
    here, each in one more entry, and the n-gram is passed on once, under the key 0. So however
    common an n-gram is, it is sent once for all these documents.
    """
    lengths = [len(ngrams) for _, ngrams in sets]
    keys = np.repeat(np.array([key for key, _ in sets], dtype=np.int64), lengths)
    hashes = np.concatenate([ngrams for _, ngrams in sets]).view(np.int64)
    order = np.argsort(hashes)
    hashes, keys = hashes[order], keys[order]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    times = np.diff(np.append(heads, len(hashes)))
    credited, credits = np.unique(keys[np.repeat(times > 1, times)], return_counts=True)
    return pa.RecordBatch.from_arrays(
        [
            # An entry of credits needs no n-gram; the set's key spreads such entries evenly.
            pa.array(np.concatenate([hashes[heads], credited])),
            pa.array(np.concatenate([np.where(times > 1, 0, keys[heads]), credited])),
            pa.array(np.concatenate([np.zeros(len(heads), dtype=np.int64), credits])),
        ],
        ["ngram", "set_key", "credits"],
    )


def _shared_counts(source: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[tuple]]) -> DataFrame:
    """How many of its n-grams each set has in common with other sets.

    ``rows`` gives the key and n-grams of the documents in a batch. Entries meet by n-gram, so
    their number grows with the input alone. The count may be slightly too high, never too low.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for key, ngrams in rows(batch):
                if key is not None and key not in waiting:
                    waiting[key] = ngrams
                    size += len(ngrams)
                if size >= BATCH_ENTRIES:
                    yield _entries(list(waiting.items()))
                    waiting, size = {}, 0
        if waiting:
            yield _entries(list(waiting.items()))

    same_ngram = Window.partitionBy("ngram").orderBy("set_key")
    whole = same_ngram.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Copies of a document from other tasks have the same key and count once.
    repeated = F.coalesce(F.lag("set_key").over(same_ngram) == F.col("set_key"), F.lit(False))
    shared = (F.first("set_key").over(whole) != F.last("set_key").over(whole)) & ~repeated
    return (
        source.mapInArrow(gather, "ngram long, set_key long, credits long")
        .select("set_key", F.when(F.col("credits") > 0, F.col("credits")).otherwise(shared.cast("long")).alias("shared"))
        .filter((F.col("shared") > 0) & (F.col("set_key") != 0))
        .groupBy("set_key")
        .agg(F.sum("shared").alias("shared"))
    )


def _lowest_third(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    for piece in slices(batch, "text"):
        for ngrams in ngram_sets(piece.column("text")):
            yield _set_key(ngrams), ngrams[: -(-len(ngrams) // 3)].copy()


def _whole_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    lists = batch.column("ngrams")
    values, bounds = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    for key, low, high in zip(batch.column("set_key").to_pylist(), bounds[:-1], bounds[1:], strict=True):
        yield key, values[low:high]


def _maybe_in(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``maybe``: whether ``column`` may be among ``keys``, never false if it is.

    The keys are marked in a bitmap of fixed size, 2^18 words of 64 bits, so it can travel with
    every task whatever the number of keys.
    """

    def word(value: str) -> Column:
        return F.floor(F.pmod(value, F.lit(_FILTER_BITS)) / 64).cast("int")

    def bit(value: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(64)).cast("int"))

    words = keys.groupBy(word(key).alias("filter_word")).agg(F.bit_or(bit(key)).alias("filter_bits"))
    marked = rows.join(F.broadcast(words), word(column) == F.col("filter_word"), "left")
    maybe = F.coalesce(F.col("filter_bits").bitwiseAND(bit(column)) != 0, F.lit(False))
    return marked.withColumn("maybe", maybe).drop("filter_word", "filter_bits")


def _sets_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The n-grams of the chosen rows, by row_key."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                sets = [ngrams.view(np.int64) for ngrams in ngram_sets(piece.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row_key"), pa.array(sets, pa.list_(pa.int64()))], ["row_key", "ngrams"]
                )

    likely = _maybe_in(docs, "row_key", chosen, "row_key").filter("maybe").select("row_key", "text")
    sets = likely.mapInArrow(collect, "row_key long, ngrams array<long>")
    return sets.join(chosen, "row_key").drop("row_key").dropDuplicates(["set_key"])


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (src, dst) that are similar enough, by exact overlap of their n-grams."""
    one = sets.select(F.col("set_key").alias("src"), F.col("ngrams").alias("src_ngrams"))
    other = sets.select(F.col("set_key").alias("dst"), F.col("ngrams").alias("dst_ngrams"))
    shared = F.size(F.array_intersect("src_ngrams", "dst_ngrams"))
    total = F.size("src_ngrams") + F.size("dst_ngrams")
    percent = round(similarity * 100)
    return (
        pairs.join(one, "src")
        .join(other, "dst")
        .select("src", "dst", shared.alias("shared"), total.alias("total"))
        .filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("src", "dst")
    )


def _first_ngrams(sets: DataFrame) -> DataFrame:
    """The n-grams of each set of which linked sets share one at least, the rare ones first.

    Linked sets share three quarters of each, so the first one they share, in any order common
    to all sets, is within the first quarter, or next to it. ``position`` counts from 0 and
    includes n-grams that no other set has; they come first and are left out. ``previous`` is
    the n-gram before, and ``shared`` how many n-grams of the set others have too.
    """
    entries = sets.select("set_key", F.explode("ngrams").alias("ngram"))
    repeated = entries.groupBy("ngram").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    ordered = entries.join(repeated, "ngram").groupBy("set_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("sets", "ngram"))), lambda entry: entry["ngram"]).alias("ordered")
    )
    alone = F.col("n_shingles") - F.size("ordered")
    needed = (F.floor(F.col("n_shingles") / 4) + 1 - alone).cast("int")
    first = F.slice("ordered", F.lit(1), F.greatest(needed, F.lit(0)))
    return (
        sets.select("set_key", "n_shingles")
        .join(ordered, "set_key")
        .select("set_key", "n_shingles", F.size("ordered").cast("long").alias("shared"), alone.alias("alone"), first.alias("first"))
        .select("*", F.posexplode("first").alias("at", "ngram"))
        .select(
            "set_key", "n_shingles", "shared", "ngram",
            (F.col("alone") + F.col("at")).alias("position"),
            F.get("first", F.col("at") - 1).alias("previous"),
        )
    )


def _may_link() -> Column:
    """Whether sizes allow a similarity of three quarters.

    Then three sevenths of both sizes together are shared, but neither set shares more n-grams
    with the other than with all sets.
    """
    return 7 * F.least("shared", "dst_shared") >= 3 * (F.col("n_shingles") + F.col("dst_size"))


def _hub_pairs(entries: DataFrame) -> DataFrame:
    """Each set with the hub it shares most first n-grams with.

    The hub of an n-gram is the set that shares most of its own n-grams: an original rather
    than one of its edited copies.
    """
    rank = F.struct((F.col("shared") / F.col("n_shingles")).alias("rank"), "set_key", "n_shingles", "shared")
    hubs = entries.groupBy("ngram").agg(F.max(rank).alias("hub"), F.count(F.lit(1)).alias("sets"))
    hubs = hubs.filter(F.col("sets") > 1).select("ngram", F.col("hub.set_key").alias("dst"), F.col("hub.n_shingles").alias("dst_size"), F.col("hub.shared").alias("dst_shared"))
    return (
        entries.join(hubs, "ngram")
        .filter((F.col("set_key") != F.col("dst")) & _may_link())
        .groupBy(F.col("set_key").alias("src"), "dst")
        .count()
        .groupBy("src")
        .agg(F.max_by("dst", F.struct("count", "dst")).alias("dst"))
    )


def _pairs_between_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """All candidate pairs whose sets are in different groups so far.

    A pair counts only where its first common n-gram may be. What follows that n-gram, in both
    sets, must suffice for a link, and the n-grams before it cannot be the same.
    """
    grouped = entries.join(groups, "set_key").select("ngram", "set_key", "n_shingles", "position", "previous", "component")
    mixed = grouped.groupBy("ngram").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    open_entries = grouped.join(mixed.filter("a < b").select("ngram"), "ngram")
    other = open_entries.select(
        "ngram", F.col("set_key").alias("dst"), F.col("n_shingles").alias("dst_size"),
        F.col("position").alias("dst_position"), F.col("previous").alias("dst_previous"), F.col("component").alias("dst_group"),
    )
    rest = F.least(F.col("n_shingles") - F.col("position"), F.col("dst_size") - F.col("dst_position"))
    return (
        open_entries.join(other, "ngram")
        .filter(
            (F.col("component") < F.col("dst_group"))
            & (7 * rest >= 3 * (F.col("n_shingles") + F.col("dst_size")))
            & F.coalesce(F.col("previous") != F.col("dst_previous"), F.lit(True))
        )
        .select(F.col("set_key").alias("src"), "dst")
        .distinct()
    )


def _links_in_part(table: pa.Table, percent: int) -> pa.Table:
    """Count, for each set of one or two parts of a group, the documents it links to.

    With two parts, only links from one to the other count.
    """
    ngrams = table.column("ngrams")
    sizes = pc.list_value_length(ngrams).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    _, ids = np.unique(pc.list_flatten(ngrams).to_numpy(), return_inverse=True)
    parts, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
    across = table.column("low")[0] != table.column("high")[0]
    marked = np.zeros(len(ids), dtype=bool)
    links = np.zeros(len(sizes), dtype=np.int64)
    for at, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        own = ids[start : start + size]
        marked[own] = True
        shared = np.add.reduceat(marked[ids], starts, dtype=np.int64)
        marked[own] = False
        linked = 100 * shared >= percent * (sizes + size - shared)
        if across:
            linked &= parts != parts[at]
        else:
            linked[at] = False
        links[at] = copies[linked].sum()
    return pa.table({"set_key": table.column("set_key"), "links": links})


def _link_counts(sets: DataFrame, groups: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """How many documents with other sets each set links to: set_key, links.

    Links never leave a group. A large group is cut into parts, and each pair of parts is
    compared by a task of its own, so that only counts and no pairs are passed on.
    """
    percent = round(similarity * 100)
    several = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / LINK_SETS).cast("int")
    dealt = (
        groups.join(several, "component")
        .withColumn("part", F.pmod(F.xxhash64("set_key"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("set_key", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    return (
        dealt.join(copies, "set_key")
        .join(sets.select("set_key", "ngrams"), "set_key")
        .groupBy("component", "low", "high")
        .applyInArrow(lambda table: _links_in_part(table, percent), "set_key long, links long")
        .groupBy("set_key")
        .agg(F.sum("links").alias("links"))
    )


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75, count_links: bool = False
) -> DataFrame:
    """Groups of documents connected by links: ``key``, row_key, n_shingles, component_id, group.

    Words stand between ASCII white space, and A-Z count as a-z. A document's set holds its
    distinct runs of five words, or all its words as one run if there are fewer. Two documents
    link if the sets' intersection makes up at least ``similarity`` (0.75 to 1) of their
    union. component_id is the smallest key in a document's group; a document without words
    or text is a group of its own. ``group`` names the group even where keys repeat or are
    NULL, and is NULL without words. row_key is a hash of key and text and tells rows apart.
    There is one result row for each input row, repeated rows included. With ``count_links``,
    n_links follows: the number of other rows that a row itself links to, copies included.
    """
    if not 0.75 <= similarity <= 1:
        raise ValueError("similarity must be from 0.75 to 1")
    rows = docs.select(F.col(key).alias("doc_key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row_key"))
    described = materialize(add_columns(rows, "text", "n_shingles long, set_key long", _describe, drop_text=True))
    distinct_sets = described.dropna(subset=["set_key"]).groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.min("doc_key").alias("doc_key"),
        F.count(F.lit(1)).alias("copies"),
    )
    shared = _shared_counts(rows.select("text"), _lowest_third)
    # Of the lowest third, linked sets share a quarter at least, or a twelfth of the set.
    chosen = materialize(
        distinct_sets.join(shared, "set_key")
        .filter(12 * F.col("shared") >= F.col("n_shingles"))
        .select("set_key", "row_key", "n_shingles")
    )
    sets = materialize(_sets_of(rows.select("row_key", "text"), chosen))
    shared = _shared_counts(sets.select("set_key", "ngrams"), _whole_sets)
    # Of the whole set, linked sets share three quarters at least.
    sets = materialize(sets.join(shared.filter("shared > 0"), "set_key").filter(4 * F.col("shared") >= 3 * F.col("n_shingles")))
    candidates = materialize(_first_ngrams(sets))
    nodes = sets.select("set_key")
    links = materialize(_linked(_hub_pairs(candidates), sets, similarity))
    groups = materialize(connected_components(nodes, links, "set_key"))
    more = materialize(_linked(_pairs_between_groups(candidates, groups), sets, similarity))
    groups = connected_components(nodes, links.unionByName(more), "set_key")
    grouped = distinct_sets.join(groups, "set_key", "left").select(
        "set_key", "doc_key", F.coalesce("component", "set_key").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_key").alias("component_id"))
    labels = grouped.join(smallest, "component").select("set_key", "component_id", F.col("component").alias("group"))
    n_links = []
    if count_links:
        copies = distinct_sets.select("set_key", "copies")
        links = _link_counts(sets, materialize(groups), copies, similarity)
        counted = copies.join(links, "set_key", "left").select(
            "set_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
        labels = labels.join(counted, "set_key")
        n_links = [F.coalesce("n_links", F.lit(0)).alias("n_links")]
    return described.join(labels, "set_key", "left").select(
        F.col("doc_key").alias(key),
        "row_key",
        "n_shingles",
        F.coalesce("component_id", "doc_key").alias("component_id"),
        "group",
        *n_links,
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """One document of each group of similar ones: that with the smallest key.

    Documents without words are similar to nothing and stay. Columns are those of ``docs``.
    Only rows that go or are repeated are looked up by a join, so most texts are not shuffled.
    """
    groups = materialize(similar_groups(docs, key, text, similarity).filter(F.col("group").isNotNull()))
    best = groups.groupBy("group").agg(
        F.min(F.struct(F.col(key).isNull(), key, "row_key"))["row_key"].alias("best"), F.count(F.lit(1)).alias("members")
    )
    several = materialize(
        groups.join(best.filter("members > 1"), "group")
        .select(F.col("row_key").alias("of_key"), (F.col("row_key") == F.col("best")).alias("stays"))
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(key, text).alias("row_key"))
    rows = _maybe_in(rows, "row_key", several, "of_key")
    looked_up = rows.filter("maybe")
    row_of = F.col("row_key") == F.col("of_key")
    # Of a document that is repeated as a whole one row stays; rows not looked for all stay.
    staying = looked_up.join(several.filter("stays"), row_of, "left_semi").dropDuplicates(["row_key"])
    others = looked_up.join(several, row_of, "left_anti")
    return rows.filter(~F.col("maybe")).unionByName(others).unionByName(staying).select("doc.*")
