"""The two data marts, their key-only audits and the load-strategy rule.

Turnover mart: complete daily balances of known accounts, with the account's
department and the currency name valid on the balance date.

Loan-holiday mart: every deal version with its repayment holidays and product name,
joined on keys alone, so deals multiply by their holidays and product versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.functions import coalesce_default, missing_ratio, valid_on
from martsmith.schemas import BALANCE_KEY, DEAL_VERSION_KEY, HOLIDAY_COLUMNS, LOAN_MART_COLUMNS, TURNOVER_MART_COLUMNS

# ---------------------------------------------------------------- turnover mart


def balances_with_accounts(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each balance paired with every account row of its key; unknown accounts drop out."""
    return balances.join(accounts.select("account_rk", "currency_cd", "department_rk"), "account_rk", "inner")


def currency_at_date(paired: DataFrame, currencies: DataFrame) -> DataFrame:
    """Left range join: add the currency names valid on ``effective_date``.

    Codes compare exactly; both ends of the range are inclusive and a NULL end never
    matches. Spark broadcasts the dictionary if its size allows and otherwise shuffles by
    the code, with the date range as a residual condition.
    """
    names = (
        currencies.select(
            F.col("currency_cd").alias("__cd"),
            "currency_name",
            F.col("effective_from_date").alias("__from"),
            F.col("effective_to_date").alias("__to"),
        )
    )
    condition = (F.col("currency_cd") == F.col("__cd")) & valid_on(F.col("effective_date"), F.col("__from"), F.col("__to"))
    return paired.join(names, condition, "left").drop("__cd", "__from", "__to")


def balance_turnover_mart(balances: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """The six-column turnover mart.

    Balances with both amounts, joined to their accounts, each with the currency names
    valid that day or ``'-1'`` when there is none.
    """
    complete = balances.filter(F.col("account_in_sum").isNotNull() & F.col("account_out_sum").isNotNull())
    named = currency_at_date(balances_with_accounts(complete, accounts), currencies)
    return named.select(
        "account_rk",
        coalesce_default("currency_name").alias("currency_name"),
        "department_rk", "effective_date", "account_in_sum", "account_out_sum",
    ).select(*TURNOVER_MART_COLUMNS)


def balances_currency_names(balances: DataFrame, accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Balances of known accounts with the currency code and the name valid that day (or NULL)."""
    named = currency_at_date(balances_with_accounts(balances, accounts), currencies)
    return named.select("account_rk", "effective_date", "currency_cd", "currency_name")


def turnover_missing_rows(balances: DataFrame, accounts: DataFrame, mart: DataFrame) -> DataFrame:
    """Balances of known accounts whose day key is absent from the mart.

    ``incomplete`` marks balances with a NULL amount: a rebuild would not add them.
    """
    source = balances.join(accounts.select("account_rk"), "account_rk", "inner")
    missing = source.join(mart.select(*BALANCE_KEY), BALANCE_KEY, "left_anti")
    return missing.select(
        "account_rk", "effective_date", "account_in_sum", "account_out_sum",
        (F.col("account_in_sum").isNull() | F.col("account_out_sum").isNull()).alias("incomplete"),
    )


def turnover_missing_count(balances: DataFrame, accounts: DataFrame, mart: DataFrame) -> DataFrame:
    """One row: how many source pairs the mart lacks, compared on the day key only."""
    return turnover_missing_rows(balances, accounts, mart).agg(F.count(F.lit(1)).alias("missing_count"))


def balances_without_account(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances whose account key is NULL or matches no account."""
    return balances.join(accounts.select("account_rk"), "account_rk", "left_anti")


def repeated_accounts(accounts: DataFrame) -> DataFrame:
    """Account keys stored more than once, with their number of distinct variants."""
    variants = accounts.groupBy("account_rk", "currency_cd", "department_rk").agg(F.count(F.lit(1)).alias("__n"))
    return (
        variants.groupBy("account_rk")
        .agg(F.sum("__n").cast("bigint").alias("account_rows"), F.count(F.lit(1)).cast("bigint").alias("variants"))
        .filter(F.col("account_rows") > 1)
    )


def accounts_with_unknown_currency(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Accounts whose currency code is NULL or absent from the dictionary (exact match)."""
    codes = (currencies.select("currency_cd").distinct())
    return accounts.join(codes, "currency_cd", "left_anti").select("account_rk", "currency_cd", "department_rk")


def closing_quantiles(balances: DataFrame, accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows and approximate 50th, 90th and 99th closing-balance percentiles per department and month."""
    closing = balances.filter(F.col("account_out_sum").isNotNull()).join(
        accounts.select("account_rk", "department_rk"), "account_rk", "inner"
    )
    quantiles = F.percentile_approx("account_out_sum", [0.5, 0.9, 0.99], accuracy)
    summary = closing.groupBy("department_rk", F.trunc("effective_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("row_count"), quantiles.alias("__q")
    )
    return summary.select(
        "department_rk", "month_start", "row_count",
        *[F.col("__q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def department_daily_totals(mart: DataFrame) -> DataFrame:
    """Totals of the turnover mart per department, currency name and day."""
    return mart.groupBy("department_rk", "currency_name", "effective_date").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.countDistinct("account_rk").alias("accounts"),
        F.sum("account_in_sum").alias("total_in_sum"),
        F.sum("account_out_sum").alias("total_out_sum"),
    )


# ---------------------------------------------------------------- loan-holiday mart


def _mart_projection() -> list[Column]:
    return [F.col("deal_num").alias("deal_number") if c == "deal_number" else F.col(c) for c in LOAN_MART_COLUMNS]


def loan_holiday_mart(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """The 19-column loan-holiday mart, joined on keys alone.

    A deal row with ``h`` holidays and ``p`` product versions yields
    ``max(1, h) * max(1, p)`` rows. Products are a dictionary that Spark broadcasts if its
    size allows, so that the hot product stays spread out. Holidays grow with the deals and
    are joined by a shuffle on ``deal_rk``.
    """
    names = (products.select("product_rk", "product_name"))
    joined = deals.join(names, "product_rk", "left").join(holidays.select("deal_rk", *HOLIDAY_COLUMNS), "deal_rk", "left")
    return joined.select(*_mart_projection())


def loan_holiday_mart_point_in_time(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """The loan-holiday mart with the product version valid on the deal version's start date."""
    names = (
        products.select(
            F.col("product_rk").alias("__prk"), "product_name",
            F.col("effective_from_date").alias("__pfrom"), F.col("effective_to_date").alias("__pto"),
        )
    )
    condition = (F.col("product_rk") == F.col("__prk")) & valid_on(F.col("effective_from_date"), F.col("__pfrom"), F.col("__pto"))
    joined = (
        deals.join(names, condition, "left")
        .drop("__prk", "__pfrom", "__pto")
        .join(holidays.select("deal_rk", *HOLIDAY_COLUMNS), "deal_rk", "left")
    )
    return joined.select(*_mart_projection())


def loan_mart_missing_rows(source: DataFrame, mart: DataFrame, keys: list[str] = DEAL_VERSION_KEY) -> DataFrame:
    """Source rows whose key is absent from the mart; a NULL key part never matches."""
    return source.join(mart.select(*keys), keys, "left_anti")


def loan_mart_missing_count(source: DataFrame, mart: DataFrame, keys: list[str] = DEAL_VERSION_KEY) -> DataFrame:
    """One row: the number of source rows whose key is absent from the mart."""
    return loan_mart_missing_rows(source, mart, keys).agg(F.count(F.lit(1)).alias("missing_count"))


def load_strategy(source: DataFrame, mart: DataFrame, keys: list[str] = DEAL_VERSION_KEY, threshold: float = 0.3) -> DataFrame:
    """One row ``(total_rows, missing_count, missing_ratio, strategy)``.

    ``total_rows`` is the mart size; the ratio is missing rows over mart rows plus one.
    ``strategy`` is NULL when nothing is missing, ``'full'`` when the ratio is above the
    threshold and ``'partial'`` otherwise. Both counts come from one union and one
    global aggregate, so no join of one-row results is needed.
    """
    missing = loan_mart_missing_rows(source, mart, keys).select(F.lit(0).alias("__t"), F.lit(1).alias("__m"))
    return _strategy_of(missing, mart, threshold)


def load_strategy_from_keys(
    deals: DataFrame, holidays: DataFrame, products: DataFrame, mart: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """:func:`load_strategy` for the loan-holiday mart without building it.

    Only deals that the mart lacks are looked at, and the rows each would make are counted from
    the number of its holidays and product versions.
    """
    absent = deals.select("product_rk", *DEAL_VERSION_KEY).join(mart.select(*DEAL_VERSION_KEY), DEAL_VERSION_KEY, "left_anti")
    versions = products.groupBy("product_rk").agg(F.count(F.lit(1)).alias("__p"))
    pauses = holidays.groupBy("deal_rk").agg(F.count(F.lit(1)).alias("__h"))
    rows = F.coalesce(F.col("__p"), F.lit(1)) * F.coalesce(F.col("__h"), F.lit(1))
    missing = absent.join(versions, "product_rk", "left").join(pauses, "deal_rk", "left").select(F.lit(0).alias("__t"), rows.alias("__m"))
    return _strategy_of(missing, mart, threshold)


def _strategy_of(missing: DataFrame, mart: DataFrame, threshold: float) -> DataFrame:
    present = mart.select(F.lit(1).alias("__t"), F.lit(0).alias("__m"))
    counts = missing.unionByName(present).agg(
        F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("__m"), F.lit(0)).cast("bigint").alias("missing_count"),
    )
    return decide_strategy(counts, threshold)


def decide_strategy(counts: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add ``missing_ratio`` and ``strategy`` to rows holding ``total_rows`` and ``missing_count``."""
    ratio = missing_ratio("missing_count", "total_rows")
    return counts.withColumn("missing_ratio", ratio).withColumn(
        "strategy",
        F.when(F.col("missing_count") == 0, F.lit(None).cast("string"))
        .when(F.col("missing_ratio") > F.lit(threshold), F.lit("full"))
        .otherwise(F.lit("partial")),
    )


def loan_mart_fanout(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Per deal: its rows, holidays, product versions and the mart rows they produce.

    Computed from counts instead of building the mart: a deal row contributes
    ``max(1, holidays) * max(1, versions of its product)`` mart rows.
    """
    versions = (products.groupBy("product_rk").agg(F.count(F.lit(1)).alias("__p")))
    per_product = (
        deals.filter(F.col("deal_rk").isNotNull())
        .groupBy("deal_rk", "product_rk")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .join(versions, "product_rk", "left")
        .withColumn("__p", F.coalesce(F.col("__p"), F.lit(0)))
    )
    per_deal = per_product.groupBy("deal_rk").agg(
        F.sum("__rows").alias("deal_rows"),
        F.sum("__p").alias("product_versions"),
        F.sum(F.col("__rows") * F.greatest(F.col("__p"), F.lit(1))).alias("__base"),
    )
    holiday_rows = holidays.filter(F.col("deal_rk").isNotNull()).groupBy("deal_rk").agg(F.count(F.lit(1)).alias("holiday_rows"))
    joined = per_deal.join(holiday_rows, "deal_rk", "left").withColumn(
        "holiday_rows", F.coalesce(F.col("holiday_rows"), F.lit(0))
    )
    mart_rows = F.col("__base") * F.greatest(F.col("holiday_rows"), F.lit(1))
    return joined.select(
        "deal_rk",
        F.col("deal_rows").cast("bigint"),
        F.col("holiday_rows").cast("bigint"),
        F.col("product_versions").cast("bigint"),
        mart_rows.cast("bigint").alias("mart_rows"),
        (mart_rows.cast("double") / F.col("deal_rows").cast("double")).alias("fanout"),
    )


def deals_without_product(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deal product keys (NULL included) that match no product."""
    keys = (products.select("product_rk").distinct())
    return (
        deals.join(keys, "product_rk", "left_anti")
        .groupBy("product_rk")
        .agg(F.count(F.lit(1)).alias("deal_rows"), F.countDistinct("deal_rk").alias("deals"))
    )


def holidays_without_deal(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Holidays whose deal key is NULL or matches no deal version."""
    return holidays.join(deals.select("deal_rk").distinct(), "deal_rk", "left_anti").select(*holidays.columns)


def deal_portfolio(deals: DataFrame, products: DataFrame, at: str) -> DataFrame:
    """Deal versions valid on date ``at`` summarised per product."""
    day = F.to_date(F.lit(at))
    valid = deals.filter(valid_on(day, F.col("effective_from_date"), F.col("effective_to_date")))
    keys = (products.select("product_rk").distinct().withColumn("known_product", F.lit(True)))
    summary = valid.groupBy("product_rk").agg(
        F.count(F.lit(1)).alias("deal_rows"),
        F.countDistinct("deal_rk").alias("deals"),
        F.sum("deal_sum").alias("total_sum"),
    )
    return summary.join(keys, "product_rk", "left").select(
        "product_rk", "deal_rows", "deals", "total_sum",
        F.coalesce(F.col("known_product"), F.lit(False)).alias("known_product"),
    )


# ---------------------------------------------------------------- exposure at month ends


def months_within(valid_from: Column, valid_to: Column, first: str, last: str) -> Column:
    """First and last month whose end lies in the closed range, counted from year 0; NULL if there is none.

    Only the month ends from ``first`` to ``last``, which are month ends themselves, count.
    """

    def months(date: Column) -> Column:
        return F.year(date) * 12 + F.month(date)

    first_day, last_day = F.lit(first).cast("date"), F.lit(last).cast("date")
    low = months(F.greatest(valid_from, first_day))
    high = months(F.least(F.date_add(valid_to, 1), F.date_add(last_day, 1))) - 1
    return F.when(valid_from.isNotNull() & valid_to.isNotNull() & (low <= high), F.struct(low.alias("low"), high.alias("high")))


def holiday_exposure(deals: DataFrame, holidays: DataFrame, first: str, last: str) -> DataFrame:
    """Per month end and department: deals and their amount, in all and on a repayment holiday.

    At each month end a deal counts once, in the version valid that day that started last (then:
    was loaded last, has the greatest amount, the greatest department; NULL lowest). It is on
    holiday if one has started and has not actually finished by then. Of versions that cover the
    same months only the one that counts is kept, so the list gathered for a deal is no longer than
    the number of such spans, however many rows the deal has. Months are only told apart after that.
    """
    version = F.struct("effective_from_date", "processed_dttm", "deal_sum", "department_rk")
    covered = months_within(F.col("effective_from_date"), F.col("effective_to_date"), first, last)
    until = F.coalesce(F.date_add("loan_holiday_fact_finish_date", -1), F.lit(last).cast("date"))
    running = months_within(F.col("loan_holiday_start_date"), until, first, last)
    versions = deals.select("deal_rk", covered.alias("months"), version.alias("version"))
    nothing = F.lit(None).cast(versions.schema["version"].dataType)
    spans = (
        versions.unionByName(holidays.select("deal_rk", running.alias("months"), nothing.alias("version")))
        .filter(F.col("deal_rk").isNotNull() & F.col("months").isNotNull())
        .groupBy("deal_rk", "months", F.col("version").isNull().alias("pause"))
        .agg(F.max("version").alias("version"))
    )
    span = F.struct("version", "months")
    gathered = spans.groupBy("deal_rk").agg(
        F.collect_list(F.when(~F.col("pause"), span)).alias("versions"), F.collect_list(F.when(F.col("pause"), span)).alias("pauses")
    )

    def covers(span: Column) -> Column:
        return (span["months"]["low"] <= F.col("month")) & (span["months"]["high"] >= F.col("month"))

    lowest, highest = (F.lit(int(day[:4]) * 12 + int(day[5:7])) for day in (first, last))
    taken = (
        gathered.filter(F.size("versions") > 0)
        .select("versions", "pauses", F.explode(F.sequence(lowest, highest)).alias("month"))
        .select("month", F.array_max(F.filter("versions", covers))["version"].alias("version"), F.exists("pauses", covers).alias("on_holiday"))
        .filter(F.col("version").isNotNull())
    )
    amount = F.coalesce(F.col("version.deal_sum"), F.lit(0).cast("decimal(18,2)"))
    nought = F.lit(0).cast("decimal(18,2)")
    totals = taken.groupBy("month", F.col("version.department_rk").alias("department_rk")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(amount).alias("total_sum"),
        F.count(F.when(F.col("on_holiday"), 1)).alias("holiday_deals"),
        F.sum(F.when(F.col("on_holiday"), amount).otherwise(nought)).alias("holiday_sum"),
    )
    month_end = F.last_day(F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)))
    return totals.select(month_end.alias("month_end"), *totals.columns[1:])
