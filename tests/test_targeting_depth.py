"""Depth of targeting, choice of channel, balance of arms and cohort retention against plain versions."""

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, variance

import pytest

from retainlab.operators.campaign import break_even_depth
from retainlab.operators.cohort import cohort_retention
from retainlab.operators.uplift_eval import arm_balance


def test_depths_equal_a_plain_loop(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice([-0.1, 0.0, 0.05, 0.1, 0.4]), float(pick.randrange(0, 90)), pick.choice([0.1, 0.5, 0.9])) for i in range(200)]
    found = break_even_depth(spark.createDataFrame(rows, "user_id long, best_uplift double, ltv_12m double, risk_score double"), [0, 5, 100]).collect()
    worth = lambda r: max(r[1], 0) * r[2]
    assert len(found) == 9
    for row in found:
        score = {"by_risk": lambda r: r[3], "by_uplift": lambda r: r[1], "by_value": worth}[row.policy]
        ordered, nets = sorted(rows, key=lambda r: (-score(r), r[0])), [0.0]
        for r in ordered:
            nets.append(nets[-1] + worth(r) - row.cost_usd)
        best = max(nets)
        assert (row.n_candidates, row.best_net_usd, row.full_net_usd) == (200, pytest.approx(best), pytest.approx(nets[-1]))
        assert nets[row.best_depth] == pytest.approx(best) and max(nets[:row.best_depth], default=-1) < best
        assert row.threshold_score == (score(ordered[row.best_depth - 1]) if row.best_depth else None)
        assert row.break_even_depth == max(d for d, net in enumerate(nets) if net >= 0)


def test_depth_without_candidates(spark):
    none = spark.createDataFrame([], "user_id long, best_uplift double, ltv_12m double, risk_score double")
    assert {(r.n_candidates, r.best_depth, r.break_even_depth, r.full_net_usd) for r in break_even_depth(none).collect()} == {(0, 0, 0, 0.0)}


def test_balance_equals_plain_moments(spark):
    rows = [(0, 1.0, 7.0), (0, 3.0, 7.0), (0, 8.0, 7.0), (1, 2.0, 7.0), (1, 9.0, 7.0)]
    found = {r.feature: r for r in arm_balance(spark.createDataFrame(rows, "treatment int, a double, c double"), ["a", "c"]).collect()}
    t, c = [2.0, 9.0], [1.0, 3.0, 8.0]
    assert found["a"].std_difference == pytest.approx((mean(t) - mean(c)) / ((variance(t) + variance(c)) / 2) ** 0.5)
    assert (found["a"].n_treated, found["a"].n_control, found["a"].is_balanced) == (2, 3, False)
    assert (found["c"].std_difference, found["c"].is_balanced) == (None, None)
    one_arm = arm_balance(spark.createDataFrame(rows[:3], "treatment int, a double, c double"), ["a"]).first()
    assert (one_arm.n_treated, one_arm.mean_treated, one_arm.mean_control, one_arm.std_difference) == (0, None, 4.0, None)


def test_retention_equals_a_loop_over_users(spark):
    pick, end = random.Random(8), dt.date(2024, 12, 31)
    day = lambda d, n: d + dt.timedelta(days=n)
    users = []
    for i in range(120):
        signup = day(dt.date(2024, 8, 1), pick.randrange(0, 150))
        users.append((i, signup, pick.choice([None, day(signup, pick.choice([0, 1, 29, 30, 31, 60, 90]))])))
    bills = [(i, day(s, 30 * k), pick.choice([9.99, 14.99, None])) for i, s, _ in users for k in range(4) if pick.random() < 0.7]
    found = cohort_retention(spark.createDataFrame(users, "user_id long, signup_date date, churn_date date"),
                             spark.createDataFrame(bills + bills[:9], "user_id long, period_start date, monthly_price double")).collect()
    cells = defaultdict(lambda: [0, 0, 0.0, 0.0])
    billed = defaultdict(float)
    for i, start, price in bills:
        billed[i, (start - users[i][1]).days // 30] += price or 0
    for i, signup, churn in users:
        k = 0
        while day(signup, 30 * k + 30) <= end:
            cell = cells[signup.replace(day=1), k]
            cell[0] += 1
            cell[1] += churn is None or churn > day(signup, 30 * k)
            cell[2] += billed[i, k]
            cell[3] += billed[i, 0]
            k += 1
    assert len(found) == len(cells)
    for r in found:
        n, active, usd, first = cells[r.signup_month, r.month_number]
        assert (r.n_observed, r.n_active, r.retention) == (n, active, active / n)
        assert r.billed_usd == pytest.approx(usd)
        assert r.revenue_retention == (pytest.approx(usd / first) if first else None)
