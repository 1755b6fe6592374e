"""From raw documents to the shards of a training mix.

Each stage takes a session, the documents its predecessor kept and the folder of tables, and
returns the documents it keeps. ``run`` stores every stage's result in the cluster's shared
folder and reads it again, so a lost executor never sends a later stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import corpus_queries, decontamination, language, mixing, ngram_join, slots
from martsmith.sources.tables import new_work_folder, read_table


CARRIED = "carried_columns"


def apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns a stage works on, and all others in one, where nothing can overwrite them."""
    others = [F.col(c) for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(None).cast("boolean").alias(CARRIED), *others).alias(CARRIED))


def together(found: DataFrame, docs: DataFrame, *needed: str, added: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``docs`` again, in their order, and those the stage adds, which replace equal names."""
    given = [F.col(c) if c in needed else F.col(CARRIED)[c].alias(c) for c in docs.columns if c not in added]
    return found.select(*given, *added)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit two languages equally well.

    Where no document names its language, there are none to compare, and all with letters stay.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(language.has_letters())
    found = language.identify_language(apart(docs, "text"), model)
    return together(found.filter(~F.col("ambiguous")), docs, "text")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return together(ngram_join.drop_similar(apart(docs, "doc_id", "text")), docs, "doc_id", "text")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.find_contamination(apart(docs, "text"), read_table(spark, folder, "benchmark"))
    return together(found.filter(~decontamination.is_contaminated(corpus_queries.CONTAMINATED_SHARE)), docs, "text")


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share, in the order of the mix."""
    keyed = apart(docs, "doc_id", "text", "source").withColumns(
        {"size": corpus_queries.word_count(), "order_key": F.xxhash64("doc_id", "text")}
    )
    return together(mixing.in_mix_order(mixing.fair_takes(keyed)), docs, "doc_id", "text", "source")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add virtual_slot, shard and position: where each document goes among 16 shards of equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = apart(docs, "doc_id", "text").withColumns({"bytes": size.cast("long"), "text_hash": F.xxhash64("text")})
    placed = slots.shard_by_slots(rows, ["doc_id"], "bytes", ["doc_id", "text_hash"], corpus_queries.SHARDS)
    return together(placed, docs, "doc_id", "text", added=("virtual_slot", "shard", "position"))


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_by_source),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
