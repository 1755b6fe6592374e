"""The two learned checks on made-up data with a known signal."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as M

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from martsmith.operators import models
from martsmith.schemas import DEAL_SCHEMA

D = dt.date


def test_balance_anomalies_find_the_injected_spike(spark):
    rng = random.Random(3)
    rows, closing = [], {}
    # Made-up balances: 40 days for 5 accounts with small movements, one large spike.
    for acc in range(1, 6):
        closing[acc] = M(1000)
        for d in range(40):
            move = M(rng.randint(-20, 20))
            if acc == 3 and d == 25:
                move = M(5000)
            opening = closing[acc]
            closing[acc] = opening + move
            rows.append((acc, D(2024, 1, 1) + dt.timedelta(days=d), opening, closing[acc]))
    balances = spark.createDataFrame(rows, "account_rk bigint, effective_date date, account_in_sum decimal(18,2), account_out_sum decimal(18,2)")
    accounts = spark.createDataFrame([(a, "643", a % 2) for a in range(1, 6)], "account_rk bigint, currency_cd string, department_rk bigint")
    flagged = models.balance_anomalies(balances, accounts).collect()
    assert [(r["account_rk"], r["effective_date"], r["chain_break"]) for r in flagged] == [(3, D(2024, 1, 26), False)]


def test_one_more_day_hardly_changes_an_accounts_profile(spark):
    # Made-up balances: account 1 moves by 100 a day, the others of its department by 10.
    def typical(days: int) -> float:
        moves = [(1, day, 100) for day in range(days - 1)] + [(1, days - 1, 90_000)]
        moves += [(account, day, 10 + day % 3) for account in (2, 3, 4) for day in range(40)]
        rows = [(account, D(2024, 1, 1) + dt.timedelta(days=day), M(0), M(move)) for account, day, move in moves]
        balances = spark.createDataFrame(rows, "account_rk bigint, effective_date date, account_in_sum decimal(18,2), account_out_sum decimal(18,2)")
        accounts = spark.createDataFrame([(a, "643", 1) for a in range(1, 5)], "account_rk bigint, currency_cd string, department_rk bigint")
        return models.balance_anomalies(balances, accounts).filter("movement = 90000").first().typical_movement

    before, after = typical(19), typical(20)
    assert 10 < before < after < 100 and after - before < 5


def observe_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3


def test_a_fitted_model_works_in_a_session_that_observed_a_query(spark):
    observe_a_query(spark)
    rows = spark.createDataFrame([(float(i % 7), float(i % 7 > 3)) for i in range(70)], "x double, label double")
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), LogisticRegression()])
    scored = models.fit_for_tasks(pipeline, rows).transform(rows)
    # An RDD sends the model itself to the tasks.
    assert all(row.prediction == row.label for row in scored.rdd.collect())


def test_holiday_model_learns_a_clear_signal(spark):
    rng = random.Random(7)
    deals, holidays = [], []
    # Made-up deals and holidays: bank holidays end, mobilisation holidays do not.
    for rk in range(1, 801):
        start = D(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 1200))
        deals.append((rk, f"N{rk}", "x", M(rng.randint(1000, 90000)), 1, rk, start, 1, 1, rng.choice(["CRED", "MORT"]), start, D(2999, 12, 31), 1))
        kind = rng.choice(["LH_BANK", "LH_MOB"])
        h_start = start + dt.timedelta(days=rng.randint(10, 300))
        finish = h_start + dt.timedelta(days=rng.randint(30, 180))
        ended = kind == "LH_BANK" if rng.random() < 0.9 else kind != "LH_BANK"
        holidays.append((rk, kind, h_start, finish, finish if ended else None, ended, finish + dt.timedelta(days=90)))
    deals_df = spark.createDataFrame(deals, DEAL_SCHEMA).withColumn("processed_dttm", F.current_timestamp().cast("timestamp_ntz"))
    holidays_df = spark.createDataFrame(
        holidays,
        "deal_rk bigint, loan_holiday_type_cd string, loan_holiday_start_date date, loan_holiday_finish_date date, "
        "loan_holiday_fact_finish_date date, loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date",
    )
    predictions, metrics = models.holiday_finish_model(holidays_df, deals_df)
    assert metrics["heldout_auc"] > 0.8
    rows = predictions.collect()
    assert all(0.0 <= r["finish_probability"] <= 1.0 for r in rows)
    assert all(r["will_finish"] == (r["loan_holiday_type_cd"] == "LH_BANK") for r in rows)


def test_client_match_model_separates_duplicates_from_namesakes(spark):
    rng = random.Random(5)
    surnames = ["Иванов", "Петров", "Сидоров", "Кузнецов", "Смирнов", "Попов", "Волков", "Зайцев"]
    given = ["Иван", "Пётр", "Олег", "Сергей", "Андрей", "Николай"]
    rows, key = [], 1
    # Made-up clients: re-keyed duplicates (same tax number, names with a Latin look-alike
    # letter or doubled space) and namesakes (same name, other tax number and birth date).
    for i in range(150):
        name = f"{rng.choice(surnames)} {rng.choice(given)} {rng.choice(given)}ович"
        birth = D(1950, 1, 1) + dt.timedelta(days=rng.randint(0, 15000))
        tax = f"{rng.randint(10**11, 10**12 - 1)}"
        rows.append((key, name, tax, birth))
        key += 1
        if i % 2 == 0:
            variant = name.replace("о", "o", 1) if "о" in name else name.replace(" ", "  ", 1)
            rows.append((key, variant, tax, birth))
        else:
            rows.append((key, name, f"{rng.randint(10**11, 10**12 - 1)}", birth + dt.timedelta(days=rng.randint(400, 9000))))
        key += 1
    history = spark.createDataFrame(
        [(k, D(2020, 1, 1), D(2999, 12, 31), n, "F", t, b, "77", dt.datetime(2020, 1, 1)) for k, n, t, b in rows],
        "client_rk bigint, effective_from_date date, effective_to_date date, client_name string, client_type_cd string, "
        "inn string, birth_date date, region_cd string, processed_dttm timestamp_ntz",
    )
    pairs, metrics = models.client_match_model(history)
    assert metrics["heldout_auc"] > 0.9
    found = {(r["client_rk_a"], r["client_rk_b"]): r["is_match"] for r in pairs.collect()}
    duplicates = [(k, k + 1) for k in range(1, key, 4)]
    assert all(found.get(p) for p in duplicates)


def test_client_matching_works_in_a_session_that_observed_a_query(spark):
    observe_a_query(spark)
    # Made-up clients: every second pair of one name shares a tax number and a birth date.
    rows = [
        (key, D(2020, 1, 1), f"name{key // 2}", "F", str(key // 2 if key // 2 % 2 else key + 1000), D(1970, 1, 1 + (0 if key // 2 % 2 else key % 2)), "77", dt.datetime(2020, 1, 1))
        for key in range(80)
    ]
    history = spark.createDataFrame(
        rows,
        "client_rk bigint, effective_from_date date, client_name string, client_type_cd string, inn string, "
        "birth_date date, region_cd string, processed_dttm timestamp_ntz",
    )
    pairs, _ = models.client_match_model(history)
    matched = {row.client_rk_a for row in pairs.filter("is_match AND client_rk_b = client_rk_a + 1 AND client_rk_a % 2 = 0").collect()}
    assert matched == {key for key in range(0, 80, 2) if key // 2 % 2}


def test_all_clients_of_one_name_are_paired(spark):
    # Made-up clients.
    profiles = spark.createDataFrame(
        [(key, "иванов иван", None, D(1970, 1, key)) for key in range(1, 5)] + [(5, "петров пётр", None, None)],
        "client_rk bigint, name string, tax_number string, birth_date date",
    )
    pairs = [(r["client_rk_a"], r["client_rk_b"]) for r in models.candidate_pairs(profiles).collect()]
    assert sorted(pairs) == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]
