"""Daily balance series: chain repairs, breaks, calendar gaps and repeated days.

A balance row is ``(account_rk, effective_date, account_in_sum, account_out_sum, ...)``;
the opening of a day should equal the closing of the previous calendar day.

The repairs pair a day with its calendar neighbour. Instead of a window over each
account (which puts a whole account's history into one task) every row is sent to its
own ``(account_rk, effective_date)`` key and, as a *provider*, to the key of the day it
serves. One shuffle on the day key then brings each day together with its neighbour's
values, so the work spreads evenly however many days one account holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.operators import relational
from martsmith.operators.common import null_to_typed
from martsmith.operators.sequence import sequence_number
from martsmith.schemas import BALANCE_KEY

_PROVIDER = "__provider"
_CANDIDATE = "__candidate"


def _attach_fix(balances: DataFrame, target: str, source: str, neighbour_offset: int, fix: str) -> DataFrame:
    """Add column ``fix``: the largest qualifying neighbour value for ``target``.

    A neighbour row is the same account ``neighbour_offset`` days away. Its non-NULL
    ``source`` value is a candidate when it differs from the non-NULL ``target`` of at
    least one row of the key. Rows without an account or a date never pair.
    """
    cols = balances.columns
    own = F.struct(*[F.col(c) for c in cols], F.lit(False).alias(_PROVIDER), null_to_typed(balances, source).alias(_CANDIDATE))
    served_day = F.date_add(F.col("effective_date"), -neighbour_offset)
    provider = F.when(
        F.col("account_rk").isNotNull() & F.col("effective_date").isNotNull() & F.col(source).isNotNull(),
        F.struct(
            *[
                F.col(c).alias(c) if c == "account_rk"
                else served_day.alias(c) if c == "effective_date"
                else null_to_typed(balances, c).alias(c)
                for c in cols
            ],
            F.lit(True).alias(_PROVIDER),
            F.col(source).alias(_CANDIDATE),
        ),
    )
    # One pass emits each row in both roles, so the input is read once.
    roles = balances.select(F.explode(F.array(own, provider)).alias("__r")).filter(F.col("__r").isNotNull()).select("__r.*")
    day = Window.partitionBy(*BALANCE_KEY)
    own_value = F.when(~F.col(_PROVIDER), F.col(target))
    both = (
        roles
        .withColumn("__lo", F.min(own_value).over(day))
        .withColumn("__hi", F.max(own_value).over(day))
    )
    qualifies = (
        F.col(_PROVIDER)
        & F.col("__lo").isNotNull()
        & ((F.col(_CANDIDATE) != F.col("__lo")) | (F.col(_CANDIDATE) != F.col("__hi")))
    )
    both = both.withColumn(fix, F.max(F.when(qualifies, F.col(_CANDIDATE))).over(day))
    return both.filter(~F.col(_PROVIDER)).drop(_PROVIDER, _CANDIDATE, "__lo", "__hi")


def _repair_keyed(keyed: DataFrame, target: str, source: str, neighbour_offset: int, changed_flag: str | None) -> DataFrame:
    """One repair over rows that all have an account."""
    fix = f"__fix_{target}"
    fixed = _attach_fix(keyed, target, source, neighbour_offset, fix)
    if changed_flag:
        fixed = fixed.withColumn(changed_flag, F.col(fix).isNotNull() & ~F.col(target).eqNullSafe(F.col(fix)))
    fixed = fixed.withColumn(target, F.coalesce(F.col(fix), F.col(target)))
    return fixed.select(*keyed.columns, *([changed_flag] if changed_flag else []))


_STEPS = {
    "opening": ("account_in_sum", "account_out_sum", -1),
    "closing": ("account_out_sum", "account_in_sum", 1),
}


def repair_steps(balances: DataFrame, steps: list[tuple[str, str | None]]) -> DataFrame:
    """Apply repairs in order; each step is ``(name, changed_flag or None)``.

    Rows without an account never change, so they are set aside once and bypass every
    shuffle; their change flags are false.
    """
    keyed = balances.filter(F.col("account_rk").isNotNull())
    keyless = balances.filter(F.col("account_rk").isNull())
    for name, flag in steps:
        target, source, offset = _STEPS[name]
        keyed = _repair_keyed(keyed, target, source, offset, flag)
        if flag:
            keyless = keyless.withColumn(flag, F.lit(False))
    return keyed.unionByName(keyless)


def repair_opening_balance(balances: DataFrame, changed_flag: str | None = None) -> DataFrame:
    """Set ``account_in_sum`` to the previous calendar day's closing where they differ.

    Candidates are the previous day's non-NULL closings that differ from a non-NULL
    opening of the day; every row of the day takes the largest candidate (repeated
    days make the choice ambiguous; taking the largest keeps it deterministic).
    Gaps are not bridged, NULLs never pair and NULL accounts never change. All other
    columns pass through. ``changed_flag`` names an optional boolean column marking
    rows whose opening changed.
    """
    return repair_steps(balances, [("opening", changed_flag)])


def repair_closing_balance(balances: DataFrame, changed_flag: str | None = None) -> DataFrame:
    """Set ``account_out_sum`` to the next calendar day's opening where they differ."""
    return repair_steps(balances, [("closing", changed_flag)])


def repair_balances(balances: DataFrame, opening_flag: str | None = None, closing_flag: str | None = None) -> DataFrame:
    """Opening repair, then the closing repair on its result (openings win)."""
    return repair_steps(balances, [("opening", opening_flag), ("closing", closing_flag)])


def repair_change_log(balances: DataFrame) -> DataFrame:
    """One row per input row and amount that the two repairs change, old and new value."""
    marked = balances.withColumn("__old_in", F.col("account_in_sum")).withColumn("__old_out", F.col("account_out_sum"))
    repaired = repair_balances(marked)

    def change(amount: str, old: str, step: str) -> Column:
        return F.when(
            ~F.col(amount).eqNullSafe(F.col(old)),
            F.struct(
                F.lit(amount).alias("amount"),
                F.col(old).alias("old_value"),
                F.col(amount).alias("new_value"),
                F.lit(step).alias("changed_by"),
            ),
        )

    changes = F.filter(
        F.array(change("account_in_sum", "__old_in", "opening"), change("account_out_sum", "__old_out", "closing")),
        lambda c: c.isNotNull(),
    )
    return repaired.select("account_rk", "effective_date", F.inline(changes))


def balance_breaks(balances: DataFrame) -> DataFrame:
    """Pairs of (day, previous calendar day) of one account whose amounts disagree.

    An equi-join on the day key: each closing is moved one day forward and met by the
    next day's opening. Repeated rows give one pair each.
    """
    current = balances.filter(F.col("account_rk").isNotNull() & F.col("account_in_sum").isNotNull()).select(
        "account_rk", "effective_date", "account_in_sum"
    )
    previous = balances.filter(F.col("account_rk").isNotNull() & F.col("account_out_sum").isNotNull()).select(
        "account_rk",
        F.date_add(F.col("effective_date"), 1).alias("effective_date"),
        F.col("account_out_sum").alias("prev_out_sum"),
    )
    return (
        current.join(previous, BALANCE_KEY, "inner")
        .filter(F.col("account_in_sum") != F.col("prev_out_sum"))
        .select(
            "account_rk", "effective_date", "account_in_sum", "prev_out_sum",
            (F.col("account_in_sum") - F.col("prev_out_sum")).alias("difference"),
        )
    )


def calendar_gaps(balances: DataFrame) -> DataFrame:
    """Maximal runs of days with no row, between an account's first and last day.

    The loaded days of each account are numbered in date order (balanced even for an
    account with a very long history) and each day meets its predecessor through an
    equi-join on ``(account_rk, number - 1)``; a distance above one day is a gap.
    """
    days = balances.filter(F.col("account_rk").isNotNull()).select("account_rk", "effective_date").distinct()
    numbered = sequence_number(days, ["account_rk"], [F.col("effective_date").asc()], "__n")
    previous = numbered.select(
        "account_rk", (F.col("__n") + 1).alias("__n"), F.col("effective_date").alias("__prev")
    )
    with_prev = numbered.join(previous, ["account_rk", "__n"], "inner")
    return with_prev.filter(F.datediff("effective_date", "__prev") > 1).select(
        "account_rk",
        F.date_add("__prev", 1).alias("gap_from"),
        F.date_add("effective_date", -1).alias("gap_to"),
        (F.datediff("effective_date", "__prev") - 1).cast("int").alias("gap_days"),
    )


def repeated_days(balances: DataFrame) -> DataFrame:
    """Account days loaded more than once, with the number of distinct amount pairs.

    Two-level aggregation: first by day and amounts (map-side combined), then by day.
    """
    per_variant = balances.groupBy("account_rk", "effective_date", "account_in_sum", "account_out_sum").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        per_variant.groupBy(*BALANCE_KEY)
        .agg(F.sum("__n").alias("duplicate_count"), F.count(F.lit(1)).alias("amount_variants"))
        .filter(F.col("duplicate_count") > 1)
        .select(
            "account_rk", "effective_date", F.col("duplicate_count").cast("bigint"),
            F.col("amount_variants").cast("bigint"), (F.col("amount_variants") > 1).alias("conflicting"),
        )
    )


def opening_candidates(balances: DataFrame) -> DataFrame:
    """Distinct qualifying candidates of the opening repair, per day key."""
    providers = (
        balances.filter(F.col("account_rk").isNotNull() & F.col("account_out_sum").isNotNull())
        .select(
            "account_rk",
            F.date_add("effective_date", 1).alias("effective_date"),
            F.col("account_out_sum").alias("candidate"),
        )
        .distinct()
    )
    openings = (
        balances.filter(F.col("account_rk").isNotNull() & F.col("account_in_sum").isNotNull())
        .groupBy(*BALANCE_KEY)
        .agg(F.min("account_in_sum").alias("__lo"), F.max("account_in_sum").alias("__hi"))
    )
    return (
        providers.join(openings, BALANCE_KEY, "inner")
        .filter((F.col("candidate") != F.col("__lo")) | (F.col("candidate") != F.col("__hi")))
        .select("account_rk", "effective_date", "candidate")
    )


def ambiguous_repairs(balances: DataFrame) -> DataFrame:
    """Day keys where the opening repair must choose among several candidate values."""
    return (
        opening_candidates(balances)
        .groupBy(*BALANCE_KEY)
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.max("candidate").alias("chosen"),
            F.min("candidate").alias("smallest"),
        )
        .filter(F.col("candidates") > 1)
    )


def repair_opening_balance_by_join(balances: DataFrame) -> DataFrame:
    """The opening repair written as neighbour join, mismatch filter and update.

    Same result as :func:`repair_opening_balance`, also on repeated day keys; it costs
    more shuffles and is kept as the direct statement of the rule.
    """
    paired = relational.previous_day_join(balances, ["account_rk"], "effective_date", ["account_out_sum"])
    corrections = relational.filter_mismatch(paired, "account_in_sum", "nb_account_out_sum").select(
        "account_rk", "effective_date", F.col("nb_account_out_sum").alias("fix")
    )
    return relational.update_from(balances, corrections, BALANCE_KEY, {"account_in_sum": "fix"})


def repair_closing_balance_by_join(balances: DataFrame) -> DataFrame:
    """The closing repair written as neighbour join, mismatch filter and update."""
    paired = relational.next_day_join(balances, ["account_rk"], "effective_date", ["account_in_sum"])
    corrections = relational.filter_mismatch(paired, "account_out_sum", "nb_account_in_sum").select(
        "account_rk", "effective_date", F.col("nb_account_in_sum").alias("fix")
    )
    return relational.update_from(balances, corrections, BALANCE_KEY, {"account_out_sum": "fix"})


def latest_day_rows(balances: DataFrame) -> DataFrame:
    """One row per account and day: the one loaded last.

    Of rows loaded at the same time the greatest closing counts, then the greatest opening, with
    NULL lowest. Rows without an account are left out. An aggregation, so a day that was sent
    very often combines before the shuffle.
    """
    rank = F.struct("processed_dttm", "account_out_sum", "account_in_sum")
    latest = balances.filter(F.col("account_rk").isNotNull()).groupBy(*BALANCE_KEY).agg(F.max(rank).alias("__last"))
    return latest.select(*BALANCE_KEY, "__last.account_in_sum", "__last.account_out_sum", "__last.processed_dttm")


def monthly_turnover(balances: DataFrame) -> DataFrame:
    """A statement per account and calendar month: opening, money in, money out, closing.

    ``balances`` holds one row per account and day, such as the repaired :func:`latest_day_rows`.
    Days with a NULL amount are left out. ``unexplained_sum`` is what the daily movements do not
    account for: 0 unless days are missing or their chain is broken.
    """
    complete = balances.filter(F.col("account_in_sum").isNotNull() & F.col("account_out_sum").isNotNull())
    movement = (F.col("account_out_sum") - F.col("account_in_sum")).cast("decimal(18,2)")
    nothing = F.lit(0).cast("decimal(18,2)")
    statement = complete.groupBy("account_rk", F.trunc("effective_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("account_in_sum", "effective_date").alias("opening_sum"),
        F.sum(F.greatest(movement, nothing)).alias("inflow_sum"),
        F.sum(F.greatest(-movement, nothing)).alias("outflow_sum"),
        F.max_by("account_out_sum", "effective_date").alias("closing_sum"),
    )
    unexplained = F.col("closing_sum") - F.col("opening_sum") - F.col("inflow_sum") + F.col("outflow_sum")
    return statement.withColumn("unexplained_sum", unexplained.cast("decimal(28,2)"))


def month_end_restatements(balances: DataFrame, accounts: DataFrame, delay_days: int = 5) -> DataFrame:
    """Month-end balances as first reported and as known now, per department and currency.

    A row counts as reported if it was loaded at most ``delay_days`` full days after the month's
    end. ``restated_accounts`` counts accounts whose two balances differ; no reported row equals
    a NULL balance, but not 0. An account stored several times counts once, under its smallest
    department and currency code; an unknown one under NULL.
    """
    month_ends = balances.filter(F.col("account_rk").isNotNull() & (F.col("effective_date") == F.last_day("effective_date")))
    in_time = F.col("processed_dttm") < F.date_add("effective_date", delay_days + 1).cast("timestamp_ntz")
    rank = F.struct("processed_dttm", "account_out_sum", "account_in_sum")
    per_account = month_ends.groupBy(*BALANCE_KEY).agg(
        F.max(F.when(in_time, rank))["account_out_sum"].alias("reported"), F.max(rank)["account_out_sum"].alias("current")
    )
    place = F.struct(F.col("department_rk").isNull(), "department_rk", F.col("currency_cd").isNull(), "currency_cd")
    places = accounts.groupBy("account_rk").agg(F.min(place).alias("__place"))
    placed = per_account.join(places, "account_rk", "left")
    return placed.groupBy(
        F.col("effective_date").alias("month_end"),
        F.col("__place.department_rk").alias("department_rk"),
        F.col("__place.currency_cd").alias("currency_cd"),
    ).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("reported"), F.lit(0)).cast("decimal(28,2)").alias("reported_sum"),
        F.coalesce(F.sum("current"), F.lit(0)).cast("decimal(28,2)").alias("current_sum"),
        F.count(F.when(~F.col("reported").eqNullSafe(F.col("current")), 1)).alias("restated_accounts"),
    )
