"""URL filtering by explicit rules and by association rules mined from them.

Explicit rules decide the URLs they fit. These URLs then serve as labelled examples: frequent
combinations of URL tokens that nearly always go with one verdict become rules for the rest.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.sources.tables import materialize

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
# A combination seen less often than this proves nothing, however small the table.
MIN_URLS = 20
_LABEL = "verdict="


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def explicit_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; NULL if none does.

    A rule is a host and the begin of a path, such as ``example.org/news/``. It fits that host
    and its subdomains.
    """
    fitting = []
    for rule, verdict in rules.items():
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting.append(
            F.when(
                fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
            )
        )
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path words and query names; numbers are one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    ending = F.concat(F.lit("domain:"), F.substring_index(host, ".", -1))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(
        F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
        lambda x: F.concat(F.lit("query:"), x),
    )
    tokens = F.concat(labels, F.array(ending), words, names)
    tokens = F.transform(tokens, lambda x: F.regexp_replace(x, r"\p{N}+", "0"))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda x: ~x.endswith(":"))))


def _rule_hosts(rules: dict[str, str]) -> list[str]:
    labels = {label for rule in rules for label in rule.partition("/")[0].split(".")}
    return sorted(prefix + label for label in labels for prefix in ("host:", "domain:"))


def leading_tokens(entries: DataFrame, least: float) -> DataFrame:
    """The tokens that at least ``least`` rows have: token, lead.

    Tokens that only ever occur together have the same ``lead``, the first of them. In mining
    they count as one, since n such tokens would have 2^n combinations that all say the same.
    The result is small: a row has few tokens, and each of these tokens is in many rows.
    """
    # Row numbers are random, so equal exclusive ors of them stand for equal sets of rows.
    used = entries.dropna(subset=["token"]).groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor("row").alias("row_set")
    )
    used = materialize(used.filter(F.col("rows") >= least))
    leads = used.groupBy("rows", "row_set").agg(F.min("token").alias("lead"))
    return materialize(used.join(leads, ["rows", "row_set"]).select("token", "lead"))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Token combinations that go with one verdict, from rows with tokens and verdict.

    The rules name leading tokens; the second result tells which tokens these stand for. A rule has antecedent, verdict, confidence and support, and index_token: the token of
    the combination that fewest URLs have, under which the rule is looked up. A rule is
    dropped if a part of its tokens already says the same with no less confidence. A rule must
    hold for ``MIN_URLS`` URLs at least.
    """
    labelled = materialize(labelled.select("tokens", "verdict", F.xxhash64(F.expr("uuid()")).alias("row")))
    examples = labelled.count()
    min_support = max(min_support, min(1.0, MIN_URLS / max(examples, 1)))
    entries = labelled.select("row", "verdict", F.explode_outer("tokens").alias("token"))
    leads = leading_tokens(entries, min_support * examples)
    baskets = (
        entries.join(leads, "token", "left")
        .groupBy("row", "verdict")
        .agg(F.collect_set("lead").alias("leads"))
        .select(F.concat("leads", F.array(F.concat(F.lit(_LABEL), F.col("verdict")))).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent")[0].startswith(_LABEL)).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.substring(F.col("consequent")[0], len(_LABEL) + 1, 1_000).alias("verdict"),
        "confidence",
        "support",
    )
    rules = materialize(rules.filter(~F.exists("antecedent", lambda x: x.startswith(_LABEL))))
    wider = rules.select(
        F.col("antecedent").alias("part"), F.col("verdict").alias("said"), F.col("confidence").alias("sure"),
    )
    # A wider rule has one token less, so leaving out each token in turn finds it by equality.
    narrower = rules.select(
        "antecedent", "verdict", "confidence", F.explode("antecedent").alias("left_out")
    ).withColumn("part", F.array_remove("antecedent", F.col("left_out")))
    implied = (
        narrower.join(wider, "part")
        .filter((F.col("said") == F.col("verdict")) & (F.col("sure") >= F.col("confidence")))
        .select("antecedent", "verdict")
        .distinct()
    )
    rules = rules.join(implied, ["antecedent", "verdict"], "left_anti")
    common = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.select("antecedent", "verdict", F.explode("antecedent").alias("token"))
        .join(common, "token")
        .groupBy("antecedent", "verdict")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("index_token"))
    )
    return rules.join(rarest, ["antecedent", "verdict"]), leads


def apply_rules(token_sets: DataFrame, rules: DataFrame, leads: DataFrame) -> DataFrame:
    """The surest rule for each distinct set of tokens that any rule fits."""
    token_sets = token_sets.select("tokens").distinct()
    led = (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(leads, "token")
        .groupBy("tokens")
        .agg(F.collect_set("lead").alias("leads"))
    )
    found = (
        led.select("tokens", "leads", F.explode("leads").alias("index_token"))
        .join(rules, "index_token")
        .filter(F.size(F.array_except("antecedent", "leads")) == 0)
    )
    order = F.struct("confidence", F.size("antecedent"), "support", "verdict", "antecedent")
    return found.groupBy("tokens").agg(F.max_by(F.struct("verdict", "antecedent", "confidence"), order).alias("mined"))


def filter_urls(
    pages: DataFrame,
    rules: dict[str, str],
    url: str = "url",
    default: str = "allow",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add host, path, rule, verdict and mined_tokens to each page.

    An explicit rule decides where one fits and is named in ``rule``. Otherwise the surest
    mined rule decides and its tokens are in ``mined_tokens``, one for all that labelled URLs
    only have together; where none fits, ``default`` holds. A URL that is NULL or has no ``://`` has an empty host and path. Columns of these
    names are replaced. Without any labelled URL nothing is mined.
    """
    added = ("host", "path", "rule", "verdict", "mined_tokens", "tokens", "fit", "mined")
    judged = (
        pages.drop(*added)
        .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
        .withColumn("fit", explicit_rule(F.col("host"), F.col("path"), rules))
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.col(url)))
        # Which URLs are labelled depends on the hosts in the rules, so these prove nothing for others.
        .withColumn("tokens", F.array_except("tokens", F.array(*map(F.lit, _rule_hosts(rules))).cast("array<string>")))
    )
    labelled = judged.filter(F.col("fit").isNotNull()).select("tokens", F.col("fit.verdict").alias("verdict"))
    mined = apply_rules(judged.filter(F.col("fit").isNull()), *mine_rules(labelled, min_support, min_confidence))
    return (
        judged.join(mined, "tokens", "left")
        .withColumn("rule", F.col("fit.rule"))
        .withColumn("verdict", F.coalesce("fit.verdict", "mined.verdict", F.lit(default)))
        .withColumn("mined_tokens", F.when(F.col("fit").isNull(), F.col("mined.antecedent")))
        .drop("tokens", "fit", "mined")
    )
