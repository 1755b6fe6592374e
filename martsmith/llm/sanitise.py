"""Personal data in texts, and terms that give it away.

Patterns find the protected values themselves. The corpus then tells which words
are as good as the value: a word that shares texts with one value in several different places,
and hardly occurs without it, leaves little doubt about the value. How little is measured
in bits, and words below the threshold are treated like personal data wherever they occur.
Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.sources.tables import materialize, new_work_folder

# Each pattern starts only where no longer match could start, so that a long run of
# characters is read once and not again from each of its characters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Characters on each side of a protected value, and words on each side of a word, that tell its places apart.
CONTEXT = 40
# A word is disclosing if it shares texts with one value in at least this many different contexts ...
MIN_CONTEXTS = 3
# ... and leaves at most this many bits of doubt about the value when it is seen anywhere.
MAX_DOUBT_BITS = 0.5
_WORDS = r"[^\p{L}\p{N}]+"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def pattern_spans(text: Column, pattern: Column, kind: str) -> Column:
    """Leftmost matches that don't overlap, with code point positions, the end exclusive."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.filter(parts, lambda part: part["value"].isNotNull())
    return F.aggregate(found, start, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.reverse(_digits(value))

    def weigh(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + weigh(at)) % 10 == 0


def protected_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers of a text.

    They are sorted by kind in that order, then by position. Matches of a pattern whose
    numbers can't be right (IP parts over 255, wrong check digits, too few or too many
    digits) are left out.
    """
    none = F.array().cast(_SPANS)
    emails = F.when(text.contains("@"), pattern_spans(text, F.lit(EMAIL), "email")).otherwise(none)
    addresses = F.when(text.rlike(IP), pattern_spans(text, F.lit(IP), "ip")).otherwise(none)
    cards = F.when(text.rlike(CARD), pattern_spans(text, F.lit(CARD), "card")).otherwise(none)
    phones = F.when(text.contains("+"), pattern_spans(text, F.lit(PHONE), "phone")).otherwise(none)
    return F.concat(
        emails,
        F.filter(addresses, lambda span: span["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        F.filter(cards, lambda span: _luhn(span["value"])),
        F.filter(phones, lambda span: F.length(_digits(span["value"])).between(8, 15)),
    )


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words that give protected values away, by text: text_key and terms.

    ``docs`` needs the column ``spans`` from ``protected_spans``. The words of a text stand
    beside each of its values, however far away, and are counted by what surrounds the value
    and what surrounds the word: both must differ, so copies of one document prove nothing.
    For those that stand beside one value often enough, all texts are counted that have the
    word, and those that have it beside the value: the share is the chance to guess the value.
    """
    texts = (
        docs.filter(F.size("spans") > 0)
        .select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"), "spans")
        .dropDuplicates(["text_key"])
    )
    values = texts.select("text_key", "text", F.explode("spans").alias("span")).select(
        "text_key",
        F.lower("span.value").alias("entity"),
        F.xxhash64(
            F.substring("text", F.greatest(F.col("span.start") - CONTEXT + 1, F.lit(1)), F.least("span.start", F.lit(CONTEXT))),
            F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT)),
        ).alias("value_context"),
    )
    # The parts of a value are no words beside it.
    unnamed = F.transform("spans", lambda s: F.struct(F.lit("").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    words = (
        texts.select("text_key", F.split(redact(F.col("text"), unnamed), _WORDS).alias("words"))
        .select("text_key", "words", F.posexplode("words").alias("at", "term"))
        .filter(F.col("term") != "")
        .select(
            "text_key",
            "term",
            F.xxhash64(F.slice("words", F.greatest(F.col("at") + 1 - CONTEXT, F.lit(1)), F.lit(2 * CONTEXT))).alias("term_context"),
        )
    )
    # What occurs less often cannot have enough contexts. So a long list of names and addresses, each
    # named once, adds no pairs of its own.
    beside = _often(words, "term").join(_often(values, "entity"), "text_key")
    beside = materialize(beside)
    contexts = beside.groupBy("entity", "term").agg(
        F.least(F.size(F.collect_set("value_context")), F.size(F.collect_set("term_context"))).alias("contexts")
    )
    together = (
        beside.select("entity", "term", "text_key").distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
    )
    near_any = beside.select("term", "text_key").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("near_any"))

    def doubt(texts: str) -> Column:
        return -F.log2(F.col("together") / F.col(texts))

    # A word beside many different values leaves too much doubt already, wherever else it occurs.
    pairs = _stored(
        contexts.filter(F.col("contexts") >= MIN_CONTEXTS)
        .join(together, ["entity", "term"])
        .join(near_any, "term")
        .filter(doubt("near_any") <= MAX_DOUBT_BITS)
        .select("entity", "term", "together")
    )
    found = _stored(
        docs.select(F.xxhash64(text).alias("text_key"), F.explode(F.array_distinct(F.split(text, _WORDS))).alias("term"))
        .join(pairs.select("term").distinct(), "term")
        .distinct()
    )
    anywhere = found.groupBy("term").agg(F.count(F.lit(1)).alias("anywhere"))
    terms = anywhere.join(pairs, "term").filter(doubt("anywhere") <= MAX_DOUBT_BITS).select("term").distinct()
    return _stored(found.join(terms, "term").groupBy("text_key").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def _often(places: DataFrame, column: str) -> DataFrame:
    """The rows whose value of ``column`` occurs as often as a disclosing term or its value must."""
    often = places.groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_CONTEXTS)
    return places.join(often.select(column), column, "left_semi")


def _stored(df: DataFrame) -> DataFrame:
    """The table written to the shared folder: Spark then knows its size and joins it accordingly."""
    path = new_work_folder(df.sparkSession, "disclosing-terms")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def term_spans(text: Column, terms: Column) -> Column:
    """Places of whole words from ``terms``."""
    any_term = F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{N}])")
    )
    return F.when(terms.isNotNull(), pattern_spans(text, any_term, TERM)).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add spans: protected values, then terms that give one away, each kind by position.

    A NULL text counts as empty and has no spans. A column spans of the input is replaced.
    """
    found = docs.drop("spans", "text_key", "terms").withColumn(
        "spans", protected_spans(F.coalesce(F.col(text), F.lit("")))
    )
    terms = disclosing_terms(found, text).withColumnRenamed("text_key", "of_key")
    return (
        found.withColumn("text_key", F.xxhash64(text))
        .join(terms, F.col("text_key") == F.col("of_key"), "left")
        .withColumn("spans", F.concat("spans", term_spans(F.coalesce(F.col(text), F.lit("")), F.col("terms"))))
        .drop("text_key", "of_key", "terms")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with protected values generalised to their kind and disclosing terms removed.

    Where spans overlap, the first one to begin decides and the others only lengthen the gap.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        added = F.when(span["start"] < state["at"], F.lit("")).otherwise(F.concat(between, label))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], added).alias("text"))

    return F.aggregate(
        ordered, start, replace, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    )
