"""The corpus operators applied to the tables of one folder.

Each function takes a session and a folder of Parquet tables and returns one row for each
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import (
    decontamination,
    language,
    mixing,
    ngram_join,
    sanitise,
    slots,
    token_alignment,
    token_counts,
    toxicity,
    url_rules,
    warc,
)
from martsmith.sources.tables import new_work_folder, read_table

SHARDS = 16
CONTEXT_TOKENS = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
CONTAMINATED_SHARE = 0.05
TOXIC_SCORE = 0.7
# Explicit URL rules: a host and the begin of a path, and what they decide.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training, one in three, so that scores can be measured on it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents: words inside them, items found, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    items = read_table(spark, folder, "benchmark")
    found = decontamination.find_contamination(docs, items, drop_text=True)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_keys").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_keys", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(CONTAMINATED_SHARE).alias("contaminated"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing three quarters of their five-word shingles, and each one's links."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return ngram_join.similar_groups(docs, count_links=True).select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    found = url_rules.filter_urls(pages, URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "mined_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 4096 tokens."""
    # The length is taken first, so that texts need not travel to the stored counts.
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = token_counts.count_tokens(docs, tokenizer, new_work_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes, by way of virtual slots."""
    docs = read_table(spark, folder, "documents")
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        checksum.alias("text_crc32"),
    )
    sharded = slots.shard_by_slots(rows, ["doc_id"], "size", ["doc_id", "text_crc32"], SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("virtual_slot"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with the weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("order_key"))
    taken = mixing.fair_takes(rows)
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("takes") * F.col("size")).alias("taken"), "finish_time"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.filter(~held_out()))
    found = language.identify_language(docs.select("doc_id", "text"), model, drop_text=True)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data, and of terms that give it away, in each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = sanitise.find_personal_data(docs)

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"] != sanitise.TERM)
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in sanitise.KINDS],
        F.sha2(_spans_text(base), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out()).select("doc_id", "toxic")
    sample = toxicity.sample_labels(labels, "doc_id")
    model = toxicity.fit_toxicity_model(docs.join(F.broadcast(sample), "doc_id"))
    found = toxicity.score_toxicity(docs, model, drop_text=True)
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, each payload once, and read back from them."""
    pages = read_table(spark, folder, "pages")
    index = warc.write_bundles(warc.mark_revisits(pages, "page_id", "html"), new_work_folder(spark, "warc"))
    # Digest and length of a stored payload are taken from what was read; a revisit states those of the full one.
    digest, size = F.sha2("payload", 256), F.octet_length("payload").cast("long")
    return warc.read_bundles(index).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(size, "payload_bytes").alias("payload_bytes"),
        F.coalesce(digest, "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens in two vocabularies correspond, compared with the whole corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    aligned = token_alignment.align_tokens(docs, os.path.join(tokenizers, BYTE_LEVEL_FILE), os.path.join(tokenizers, TOKENIZER_FILE))
    return token_alignment.score_alignments(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
