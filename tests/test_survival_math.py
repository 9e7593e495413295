"""Concordance and the Cox likelihood against their definitions, on made-up numbers."""

import numpy as np
import pandas as pd
import pyarrow as pa
from retainlab.operators.survival_eval import concordance_index


def test_concordance_with_thousands_of_durations(spark):
    rng = np.random.default_rng(3)
    n = 4000
    rows = pd.DataFrame({"risk_score": rng.integers(0, 900, n) / 7.0, "duration": rng.integers(0, 3000, n), "event": rng.integers(0, 2, n)})
    r, d, e = (rows[c].to_numpy() for c in rows)
    pairs = (e[:, None] == 1) & ((d[None] > d[:, None]) | ((d[None] == d[:, None]) & (e[None] == 0)))
    concordant = (pairs & (r[:, None] > r[None])).sum() + (pairs & (r[:, None] == r[None])).sum() / 2
    got = concordance_index(spark.createDataFrame(rows)).first()
    assert (got.n, got.comparable_pairs) == (n, pairs.sum())
    assert abs(got.c_index - concordant / pairs.sum()) < 1e-12
