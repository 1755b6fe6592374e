"""Token counts with a digest cache.

Counting tokens is slow, and corpora repeat themselves from one run to the next. Counts are
therefore stored by two digests: that of the content and that of the tokenizer file. Only
contents the cache does not know are encoded, each once, and added to it.
"""

from __future__ import annotations

import hashlib
import pathlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.arrow_text import slices

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"
# Texts given to the tokenizer at once; its token lists are the largest objects in a task.
TEXTS_AT_ONCE = 64


def content_digest(text: str) -> Column:
    """Digest of a text's UTF-8 bytes. A NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def token_counter(kind: str, model: bytes):
    """A function from texts to token counts, without begin, end or other added tokens.

    ``kind`` is the tokenizer file's ending: ``.model`` (sentencepiece) or ``.json`` (tokenizers).
    """
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    if kind == ".json":
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    raise ValueError(f"no tokenizer library for files ending in {kind!r}")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text: str = "text") -> DataFrame:
    """Add n_tokens, the number of tokens of each whole text.

    ``tokenizer_path`` is a file on the driver's machine; its bytes travel with the tasks.
    ``cache_path`` is a Parquet folder that all executors reach; it is created if missing
    and grows by the contents it did not know. Another tokenizer file, or another version
    of it, has entries of its own. A NULL text counts as empty. A column n_tokens of the
    input is replaced.
    """
    path = pathlib.Path(tokenizer_path)
    model = path.read_bytes()
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    known = known.filter(F.col("tokenizer_digest") == version).select("content_digest")
    contents = docs.select(
        content_digest(text).alias("content_digest"), F.coalesce(F.col(text), F.lit("")).alias("content")
    )
    misses = contents.join(known, "content_digest", "left_anti").dropDuplicates(["content_digest"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path.suffix, model)
        for batch in batches:
            for piece in slices(batch, "content"):
                counts: list[int] = []
                for start in range(0, piece.num_rows, TEXTS_AT_ONCE):
                    counts += count(piece.column("content").slice(start, TEXTS_AT_ONCE).to_pylist())
                digests, n = piece.column("content_digest"), piece.num_rows
                yield pa.RecordBatch.from_arrays(
                    [digests, pa.array([version] * n, pa.string()), pa.array(counts, pa.int64())],
                    ["content_digest", "tokenizer_digest", "n_tokens"],
                )

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    stored = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .filter(F.col("tokenizer_digest") == version)
        .groupBy(F.col("content_digest").alias("stored_digest"))
        .agg(F.first("n_tokens").alias("n_tokens"))
    )
    return (
        docs.drop("n_tokens", "text_digest")
        .withColumn("text_digest", content_digest(text))
        .join(stored, F.col("text_digest") == F.col("stored_digest"), "left")
        .drop("text_digest", "stored_digest")
    )
