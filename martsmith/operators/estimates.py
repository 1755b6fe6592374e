"""Estimates that trade exactness for speed: a sampled load-strategy decision.

The loan-mart audit compares every joined source row with the mart. The estimate
samples *deals* by a hash of ``deal_rk`` and applies the same predicate to the mart.
Because the audit compares keys that contain ``deal_rk``, a sampled deal is audited
exactly against its own mart rows; only the choice of deals is random. Each sampled
missing row stands for ``1 / fraction`` rows (a Horvitz-Thompson estimate). Rows with
a NULL ``deal_rk`` or ``effective_from_date`` are always missing and are counted exactly. Hashing, unlike
``sample()``, picks the same deals in every input and on every recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators import marts

# Share of deals to audit, the same for every size of the mart. The relative error of the
# missing count falls with the root of the number of missing deals, so with this share it
# stays near 1% for marts that lack a few thousand deals, and far below that for large ones.
SAMPLE_FRACTION = 0.8
_BUCKETS = 1 << 20


def deal_sample(column: Column, fraction: float, seed: int = 17) -> Column:
    """Deterministic sampling predicate on a key: true for about ``fraction`` of keys."""
    bucket = F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(_BUCKETS))
    return bucket < F.lit(int(round(fraction * _BUCKETS)))


def estimate_load_strategy(
    deals: DataFrame,
    holidays: DataFrame,
    products: DataFrame,
    mart: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    threshold: float = 0.3,
) -> DataFrame:
    """One row ``(total_rows, est_missing_count, est_missing_ratio, strategy, fraction)``.

    ``total_rows`` (the mart size) is exact.
    """
    keyless = F.col("deal_rk").isNull() | F.col("effective_from_date").isNull()
    chosen = deal_sample(F.col("deal_rk"), fraction)
    sampled_deals = deals.filter(keyless | chosen)
    keyless_deals = deals.filter(F.col("effective_from_date").isNull()).select("deal_rk").distinct()
    keyless_holidays = holidays.filter(~chosen).join(keyless_deals, "deal_rk", "left_semi")
    sampled_holidays = holidays.filter(chosen).unionByName(keyless_holidays.select(*holidays.columns))
    sampled_mart = mart.filter(chosen)
    source = marts.loan_holiday_mart(sampled_deals, sampled_holidays, products)
    weight = F.when(keyless, F.lit(1.0)).otherwise(F.lit(1.0 / fraction))
    missing = marts.loan_mart_missing_rows(source, sampled_mart).select(weight.alias("__w"), F.lit(0).alias("__t"))
    present = mart.select(F.lit(0.0).alias("__w"), F.lit(1).alias("__t"))
    counts = missing.unionByName(present).agg(
        F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.round(F.coalesce(F.sum("__w"), F.lit(0.0))).cast("bigint").alias("missing_count"),
    )
    decided = marts.decide_strategy(counts, threshold)
    return decided.select(
        "total_rows",
        F.col("missing_count").alias("est_missing_count"),
        F.col("missing_ratio").alias("est_missing_ratio"),
        "strategy",
        F.lit(fraction).alias("fraction"),
    )
