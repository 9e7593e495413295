"""The stability index equals a plain calculation."""

import math
import random

import pytest

from retainlab.operators.drift import population_drift

SCHEMA = "user_id long, few double, many double, same double"


def plain_index(reference, current):
    ordered, n = sorted(reference), len(reference)
    edges = sorted({ordered[math.ceil(n * k / 10) - 1] for k in range(1, 10)})
    share = lambda values, c: max(sum(sum(e < v for e in edges) == c for v in values) / len(values), 0.0001)
    pairs = [(share(reference, c), share(current, c)) for c in range(len(edges) + 1)]
    return sum((q - p) * math.log(q / p) for p, q in pairs)


def test_index_equals_plain_version(spark):
    pick = random.Random(5)
    draw = lambda n, shift: [(i, float(pick.randrange(4) + shift), round(pick.gauss(shift, 1), 6), 7.0) for i in range(n)]
    old, new = draw(333, 0), draw(250, 1)
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    dates = ["2024-07-01", "2024-08-01", "2024-09-01"]
    current = table(new).selectExpr("*", "date'2024-07-01' as snapshot_date").unionByName(table(old).selectExpr("*", "date'2024-08-01' as snapshot_date"))
    found = {(str(r.snapshot_date), r.feature): r for r in population_drift(table(old), current, dates, ["few", "many", "same"]).collect()}
    assert len(found) == 9
    for i, feature in enumerate(["few", "many", "same"], start=1):
        moved, equal, empty = (found[day, feature] for day in dates)
        assert moved.psi == pytest.approx(plain_index([r[i] for r in old], [r[i] for r in new]))
        assert (moved.n_reference, moved.n_current) == (333, 250)
        assert moved.mean_current == pytest.approx(sum(r[i] for r in new) / 250)
        assert moved.is_stable == (feature == "same")
        assert equal.psi == pytest.approx(0) and equal.is_stable
        assert (empty.n_current, empty.mean_current, empty.psi, empty.is_stable) == (0, None, None, None)


def test_nobody_to_compare_with(spark):
    some = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], SCHEMA)
    row = population_drift(some.limit(0), some.selectExpr("*", "date'2024-07-01' as snapshot_date"), ["2024-07-01"], ["few"]).first()
    assert (row.n_reference, row.n_current, row.mean_reference, row.mean_current, row.psi, row.is_stable) == (0, 1, None, 2.0, None, None)
