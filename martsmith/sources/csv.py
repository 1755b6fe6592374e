"""Loading CSV files of mixed encodings into a keyed store.

Incoming files are comma-separated with a header, in UTF-8 (optionally with a byte
order mark) or in Windows-1251. Spark's CSV reader does not accept Windows-1251, so
such files are read as ISO-8859-1, which maps every byte to one character, and the
high half of the byte range is then translated to the Windows-1251 characters. The
same table, reversed, writes Windows-1251 files.

One distributed text scan inspects all files at once: per file it tells whether every
line is valid UTF-8 and what the header line is. Only this per-file summary reaches
the driver. Files are then read in groups of equal encoding and header, so columns
are always matched by name, never by position, and the groups are unioned by name. A folder
named ``*.csv`` with part files, as Spark writes it, counts as one file.

The same scan tells whether a quoted value spans lines anywhere in a file: then some line has
an odd number of quotes. Only such a file must be parsed by one task; all others are split
like any large text file.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("martsmith.csv")

# Windows-1251 characters of the bytes 0x80..0xFF in byte order, taken from Python's
# standard codec; the one unassigned byte (0x98) becomes U+FFFD.
WINDOWS_1251_HIGH = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")
# The same bytes as ISO-8859-1 characters (U+0080..U+00FF).
LATIN_1_HIGH = bytes(range(0x80, 0x100)).decode("latin-1")

# Cell values that mean "no value".
NULL_WORDS = ("", "NA", "NULL", "NaN")
# The longer list that data-frame readers commonly take for missing values.
ALL_NULL_WORDS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#N/A N/A", "#NA",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

BOM = "\ufeff"

# A comma between column names: an even number of quotes follows it, so it is not in a quoted name.
HEADER_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def decode_windows_1251(column: Column) -> Column:
    """Text read as ISO-8859-1 turned into the Windows-1251 text it encodes."""
    return F.translate(column, LATIN_1_HIGH, WINDOWS_1251_HIGH)


def encode_windows_1251(column: Column) -> Column:
    """Text turned into ISO-8859-1 characters whose bytes are its Windows-1251 encoding."""
    return F.translate(column, WINDOWS_1251_HIGH, LATIN_1_HIGH)


def clean_name(column: Column) -> Column:
    """A header name without byte order mark, surrounding spaces or quotes; doubled quotes become one."""
    name = F.trim(F.regexp_replace(column, BOM, ""))
    return F.when(name.rlike('^".*"$'), F.regexp_replace(F.regexp_replace(name, '^"|"$', ""), '""', '"')).otherwise(name)


def _place() -> tuple[Column, Column, Column]:
    """Path and name of the file a row is from, and a struct that orders the rows of a file.

    A folder ``*.csv`` of ``part-*`` files, each with the header, is one file, as Spark writes it.
    """
    path = F.regexp_replace("_metadata.file_path", r"(?<=\.csv)/part-[^/]*$", "")
    at = F.struct(F.col("_metadata.file_name"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    name = F.when(path == F.col("_metadata.file_path"), F.col("_metadata.file_name")).otherwise(F.element_at(F.split(path, "/"), -1))
    return path, name, at


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per file: ``file_path, file_name, encoding, spans_lines, header``.

    ``encoding`` is ``'utf-8'`` when every line is valid UTF-8, else ``'windows-1251'``;
    ``spans_lines`` tells whether a quoted value may hold a line break; ``header`` is the list
    of cleaned column names.
    """
    path, name, at = _place()
    lines = spark.read.text(list(paths)).select(path.alias("file_path"), name.alias("file_name"), at.alias("__at"), "value")
    per_file = lines.groupBy("file_path", "file_name").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("__utf8"),
        F.bool_or(F.length(F.translate("value", '"', "")) % 2 != F.length("value") % 2).alias("spans_lines"),
        F.min_by("value", "__at").alias("__first"),
    )
    encoding = F.when(F.col("__utf8"), F.lit("utf-8")).otherwise(F.lit("windows-1251"))
    first_line = F.when(F.col("__utf8"), F.col("__first")).otherwise(decode_windows_1251(F.col("__first")))
    return per_file.select(
        "file_path", "file_name", encoding.alias("encoding"), "spans_lines",
        F.transform(F.split(first_line, HEADER_COMMA), clean_name).alias("header"),
    )


def header_report(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add to the file summary the required names missing from each header, the extra
    names (in header order) and ``ok``; column order alone never fails a file."""
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.filter(wanted, lambda c: ~F.array_contains(F.col("header"), c))
    extra = F.filter(F.col("header"), lambda c: ~F.array_contains(wanted, c))
    return files.select(
        "*",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("ok"),
    )


def _groups(summary: list[dict]) -> dict[tuple, list[str]]:
    groups: dict[tuple, list[str]] = {}
    for s in summary:
        groups.setdefault((s["encoding"], s["spans_lines"], tuple(s["header"])), []).append(s["file_path"])
    return groups


def _read_group(spark: SparkSession, encoding: str, spans_lines: bool, header: tuple, files: list[str]) -> DataFrame:
    raw = (
        spark.read.options(header=True, multiLine=spans_lines, escape='"', quote='"', mode="FAILFAST")
        .option("encoding", "UTF-8" if encoding == "utf-8" else "ISO-8859-1")
        .schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))]))
        .csv(files)
    )
    path, name, at = _place()
    decode = (lambda c: c) if encoding == "utf-8" else decode_windows_1251
    return raw.select(
        *[decode(F.col(f"`{c}`")).alias(column) for c, column in zip(raw.columns, header, strict=True)],
        name.alias("__file"), path.alias("__path"), at.alias("__line"),
    )


def file_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Per file: ``file_name``, ``encoding`` and ``data_rows``, the records after the header.

    Records are counted by the CSV parser, so a quoted value spanning lines is one.
    """
    summary = [r.asDict() for r in inspect_files(spark, paths).collect()]
    counts = None
    for group, files in sorted(_groups(summary).items()):
        part = _read_group(spark, *group, files).groupBy("__path").agg(F.count(F.lit(1)).alias("data_rows"))
        counts = part if counts is None else counts.unionByName(part)
    files_df = spark.createDataFrame(
        [(s["file_path"], s["file_name"], s["encoding"]) for s in summary], "__path string, file_name string, encoding string"
    )
    return (
        files_df.join(counts, "__path", "left")
        .select("file_name", "encoding", F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"))
    )


def _value(column: str, null_words: Sequence[str]) -> Column:
    return F.when(~F.col(column).isin(*null_words), F.col(column))


def _parsed(value: Column, data_type: T.DataType) -> Column:
    """The text as ``data_type``, or NULL if it is no number or existing ISO date."""
    if isinstance(data_type, T.StringType):
        return value
    parsed = value.try_cast(data_type)
    return F.when(value.rlike(ISO_DATE), parsed) if isinstance(data_type, T.DateType) else parsed


def read_cells(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, null_words: Sequence[str] = NULL_WORDS
) -> tuple[DataFrame, list[dict]]:
    """Read CSV files by column name, marking the cells that their column's type can't hold.

    Returns the rows and the per-file summary. A row has the columns of ``schema`` (NULL where
    a cell is unreadable), ``__file`` and ``__line``, which give the order in the file,
    ``__unreadable`` (column_name and raw_value of each bad cell) and, if there are any,
    ``__cells``, the exact text of all its cells. ``null_words`` are the cells that mean NULL.
    Raises before reading any data if a file lacks a required column.
    """
    summary = [r.asDict() for r in header_report(inspect_files(spark, paths), schema.fieldNames()).collect()]
    failed = [s for s in summary if not s["ok"]]
    if failed:
        details = "; ".join(f"{s['file_name']}: missing {s['missing_columns']}" for s in failed)
        raise ValueError(f"CSV files lack required columns: {details}")
    rows = None
    for group, files in sorted(_groups(summary).items()):
        part = _read_group(spark, *group, files).select(*schema.fieldNames(), "__file", "__line")
        rows = part if rows is None else rows.unionByName(part)
    for s in summary:
        log.info("CSV %s read as %s", s["file_name"], s["encoding"])
    typed = {f.name: _parsed(_value(f.name, null_words), f.dataType) for f in schema.fields}
    bad = F.filter(
        F.array(*[
            F.when(_value(f.name, null_words).isNotNull() & typed[f.name].isNull(),
                   F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("raw_value")))
            for f in schema.fields
        ]),
        lambda cell: cell.isNotNull(),
    )
    cells = F.when(F.size(bad) > 0, F.struct(*schema.fieldNames()))
    return rows.select(
        *[typed[f.name].alias(f.name) for f in schema.fields], "__file", "__line",
        bad.alias("__unreadable"), cells.alias("__cells"),
    ), summary


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, null_words: Sequence[str] = NULL_WORDS
) -> tuple[DataFrame, list[dict]]:
    """Like :func:`read_cells` for files that must be readable throughout: a bad cell ends the query."""
    rows, summary = read_cells(spark, paths, schema, null_words)
    message = F.concat(F.lit("unreadable cells in "), F.col("__file"), F.lit(": "), F.to_json("__unreadable"))
    readable = F.when(F.size("__unreadable") > 0, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return rows.filter(readable).drop("__unreadable", "__cells"), summary


# Size of the bitmap that marks contested keys: it travels to every task, whatever the number of keys.
CONTESTED_BITS = 1 << 26


def _contested(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """``batch`` and a condition that holds for each row whose key another row has, here or in ``target``.

    It may hold for a few other rows too. Only keys are shuffled to find that out.
    """
    held = batch.select(*keys)
    if target is not None:
        held = held.unionByName(target.select(*keys).distinct())
    shared = held.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > 1)
    place = F.pmod(F.xxhash64(*[F.col(k).cast(held.schema[k].dataType) for k in keys]), F.lit(CONTESTED_BITS))
    word = F.floor(place / 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    words = shared.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    marked = batch.join(F.broadcast(words), word == F.col("__word"), "left")
    return marked, F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to append: the first row of each new key, plus keyless rows.

    A row is skipped when its key is already in ``target`` or an earlier batch row
    (by ``order``) has it; a NULL key part never conflicts. With no keys every row is
    appended. Rows whose key no other row has pass as they are; only the others are shuffled.
    Their first row per key is chosen by aggregation (``min_by``), which combines map-side, so
    a key repeated many times never gathers in one task. ``batch`` is read more than once.
    """
    columns = [c for c in batch.columns if c not in order]
    if not keys:
        return batch.select(*columns)
    keyless = F.lit(False)
    for k in keys:
        keyless = keyless | F.col(k).isNull()
    marked, contested = _contested(target, batch.filter(~keyless), keys)
    firsts = (
        marked.filter(contested)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("__row"))
        .select("__row.*")
    )
    if target is not None:
        firsts = firsts.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return batch.filter(keyless).select(*columns).unionByName(marked.filter(~contested).select(*columns)).unionByName(firsts.select(*columns))
