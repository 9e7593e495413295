"""Tree ensembles on the level-wise histogram engine.

* Random survival forest: bootstrap trees with log-rank splits; each leaf
  keeps its Kaplan-Meier and Nelson-Aalen curves (Ishwaran et al. 2008).
* Boosted survival: regression trees fitted to the Cox-loss gradient
  ``event - exp(f) H0(duration)`` with a Breslow baseline (Ridgeway 1999).
* Uplift forest: splits maximise the gain in Kullback-Leibler divergence
  between the arms' churn rates (Rzepakowski and Jaroszewicz 2012).
* Causal forest: honest trees on residualised outcome and treatment; leaf
  effects ``sum(t y) / sum(t^2)`` come from the half of the rows not used to
  split (Athey, Tibshirani and Wager 2019).

Every uplift model reports ``P(churn | control) - P(churn | treated)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.models.common import load_json, save_json
from retainlab.models.trees import (Forest, binned_table, fit_bins, grow_forest, histogram_pass, leaf_histogram,
                                    poisson_weights, route, score_rows, uniforms, with_values)

#: Durations that the survival trees tell apart.
DURATION_STEPS = 200
#: Rounds of boosting after which each row's score is stored.
_ROUNDS_TOGETHER = 10


def _revcumsum(a: np.ndarray, axis: int) -> np.ndarray:
    return np.flip(np.cumsum(np.flip(a, axis=axis), axis=axis), axis=axis)


def _duration_grid(train: DataFrame, duration: str, steps: int = DURATION_STEPS) -> list[float]:
    """The distinct durations, or ``steps`` of their quantiles where there are more."""
    day = F.col(duration).cast("double")
    grid = [float(r[0]) for r in train.select(day).distinct().orderBy(1).limit(steps + 1).collect()]
    if len(grid) > steps:
        shares = [(i + 1) / steps for i in range(steps)]
        found = train.agg(F.percentile_approx(day, shares, 100 * steps).alias("q"), F.max(day).alias("last")).first()
        grid = sorted({*found["q"], found["last"]})
    return grid


def _on_grid(train: DataFrame, grid: Sequence[float], duration: str) -> DataFrame:
    """Add ``gi``, the number of the first grid value that a duration does not exceed."""
    if len(grid) < 2:
        return train.withColumn("gi", F.lit(0))
    after = np.nextafter(np.asarray(grid[:-1]), np.inf).tolist()
    days = train.withColumn("_days", F.col(duration).cast("double"))
    found = Bucketizer(splits=[-math.inf, *after, math.inf], inputCol="_days", outputCol="_step").transform(days)
    return found.withColumn("gi", F.col("_step").cast("int")).drop("_days", "_step")


def _step_index(grid: Sequence[float], days: Sequence[float]) -> np.ndarray:
    return np.searchsorted(np.asarray(grid), np.asarray(days, dtype=float), side="right") - 1


# ================================================================ random survival forest

@dataclass
class SurvivalForest:
    forest: Forest
    grid: list[float]

    def predict(self, bins: np.ndarray, days: Sequence[float]) -> dict:
        f = self.forest
        leaf = route(bins, f.feat, f.thr, f.depth)
        surv, chf = f.leaf["S"], f.leaf["H"]
        n_t = f.feat.shape[0]
        s_mean = np.zeros((bins.shape[0], len(self.grid)))
        risk = np.zeros(bins.shape[0])
        for t in range(n_t):
            s_mean += surv[t, leaf[:, t]]
            risk += chf[t, leaf[:, t]].sum(axis=1)
        s_mean /= n_t
        idx = _step_index(self.grid, days)
        out = {"risk_score": risk / n_t}
        for d, i in zip(days, idx):
            out[f"survival_{int(d)}d"] = np.ones(bins.shape[0]) if i < 0 else s_mean[:, i]
        return out

    def transform(self, df: DataFrame, days: Sequence[int] = (7, 14, 30, 45, 60), keep=("user_id",)) -> DataFrame:
        cols = ["risk_score"] + [f"survival_{d}d" for d in days]
        return score_rows(df, self.forest.features, self.forest.edges, lambda b: self.predict(b, days), cols, keep)

    def curve_transform(self, df: DataFrame, days: Sequence[int], keep=("user_id",)) -> DataFrame:
        cols = ["risk_score"] + [f"survival_{d}d" for d in days]
        scored = score_rows(df, self.forest.features, self.forest.edges, lambda b: self.predict(b, days), cols, keep)
        return scored.withColumn("curve", F.array(*[F.col(f"survival_{d}d") for d in days]))

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, {"kind": "survival_forest", "forest": self.forest.to_json(), "grid": self.grid})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SurvivalForest":
        d = load_json(spark, path)
        return SurvivalForest(Forest.from_json(d["forest"]), d["grid"])


def fit_survival_forest(train: DataFrame, features: Sequence[str], n_trees: int = 50, depth: int = 4,
                        min_split: int = 20, min_leaf: int = 10, n_bins: int = 16, mtry: int | None = None,
                        seed: int = 42, duration: str = "duration", event: str = "event",
                        edges: list[list[float]] | None = None) -> SurvivalForest:
    """Random survival forest with log-rank splits, grown level by level on the cluster.

    ``edges`` are the ``fit_bins`` of these rows and features, if they are known already.

    Where there are more than ``DURATION_STEPS`` distinct durations, each counts
    as the next of that many quantiles, in splits and in curves.
    """
    features = list(features)
    edges = edges or fit_bins(train, features, n_bins)
    grid = _duration_grid(train, duration)
    n_d = len(grid)
    table = binned_table(_on_grid(train, grid, duration), features, edges,
                         ["gi", F.col(event).cast("boolean").alias("e")])
    mtry = mtry or max(1, int(math.sqrt(len(features))))

    def row_stats(pdf, bins):
        e = pdf["e"].to_numpy().astype(np.float64)
        return np.stack([np.ones_like(e), e], axis=1), pdf["gi"].to_numpy().astype(np.int64)

    def row_weights(pdf, n_t):
        return poisson_weights(uniforms(pdf["user_id"].to_numpy(), np.arange(n_t), seed))

    def split_score(hist):  # (T, n, mtry, B, D, 2)
        left = np.cumsum(hist, axis=3)
        total = left[:, :, :, -1:, :, :]
        n_l, n_tot = left[..., 0].sum(axis=4), total[..., 0].sum(axis=4)
        at_l, at = _revcumsum(left[..., 0], 4), _revcumsum(total[..., 0], 4)
        o_l, o = left[..., 1], total[..., 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            frac = np.where(at > 0, at_l / at, 0.0)
            expected = o * frac
            var = np.where(at > 1, o * frac * (1 - frac) * (at - o) / (at - 1), 0.0)
            num = (o_l - expected).sum(axis=4)
            v = var.sum(axis=4)
            stat = np.where(v > 0, num ** 2 / v, -np.inf)
        valid = (n_l >= min_leaf) & ((n_tot - n_l) >= min_leaf)
        score = np.where(valid, stat, -np.inf)
        can_split = n_tot[:, :, 0, 0] >= min_split
        return score, can_split

    feat, thr, node_stats = grow_forest(table, len(features), n_trees, depth, n_bins, mtry, 2, row_stats,
                                        row_weights, split_score, seed, stat_axis=n_d)
    exits, events = node_stats[..., 0], node_stats[..., 1]            # (T, heap, D)
    at_risk = _revcumsum(exits, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        h = np.where(at_risk > 0, events / at_risk, 0.0)
    forest = Forest(features, edges, depth, feat, thr,
                    {"S": np.cumprod(1 - h, axis=2), "H": np.cumsum(h, axis=2)},
                    {"n_trees": n_trees, "min_split": min_split, "min_leaf": min_leaf, "mtry": mtry})
    return SurvivalForest(forest, grid)


# ================================================================ boosted survival

@dataclass
class BoostedSurvival:
    forest: Forest            # one tree per round; leaf["value"] holds leaf outputs (already scaled)
    grid: list[float]
    baseline: list[float]     # Breslow cumulative hazard on the grid at the final scores
    importance: list[float]

    def raw(self, bins: np.ndarray) -> np.ndarray:
        f = self.forest
        leaf = route(bins, f.feat, f.thr, f.depth)
        vals = f.leaf["value"]
        return sum(vals[t, leaf[:, t]] for t in range(f.feat.shape[0])) if f.feat.shape[0] else np.zeros(len(bins))

    def predict(self, bins: np.ndarray, days: Sequence[float]) -> dict:
        fx = self.raw(bins)
        out = {"risk_score": fx}
        idx = _step_index(self.grid, days)
        for d, i in zip(days, idx):
            h0 = 0.0 if i < 0 else self.baseline[i]
            out[f"survival_{int(d)}d"] = np.exp(-h0 * np.exp(fx))
        return out

    def transform(self, df: DataFrame, days: Sequence[int] = (7, 14, 30, 45, 60), keep=("user_id",)) -> DataFrame:
        cols = ["risk_score"] + [f"survival_{d}d" for d in days]
        return score_rows(df, self.forest.features, self.forest.edges, lambda b: self.predict(b, days), cols, keep)

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, {"kind": "boosted_survival", "forest": self.forest.to_json(), "grid": self.grid,
                                "baseline": self.baseline, "importance": self.importance})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedSurvival":
        d = load_json(spark, path)
        return BoostedSurvival(Forest.from_json(d["forest"]), d["grid"], d["baseline"], d["importance"])


def fit_boosted_survival(train: DataFrame, features: Sequence[str], n_trees: int = 50, depth: int = 3,
                         learning_rate: float = 0.1, subsample: float = 0.8, min_split: int = 20,
                         min_leaf: int = 10, n_bins: int = 16, seed: int = 42, duration: str = "duration",
                         event: str = "event", edges: list[list[float]] | None = None) -> BoostedSurvival:
    """Gradient boosting on the Cox partial likelihood, one level-wise tree per round.

    A short job before each round sums ``exp(f)`` and events per duration over
    all rows.  That gives the Breslow baseline and so every row's gradient, and
    the histograms of the round need no axis for the duration.  Every few rounds
    each row's score is stored, so a pass only adds the trees since then.  Many
    distinct durations are put on quantiles as in the survival forest, and
    ``edges`` are as there.
    """
    features = list(features)
    edges = edges or fit_bins(train, features, n_bins)
    grid = _duration_grid(train, duration)
    n_d, p = len(grid), len(features)
    table = binned_table(_on_grid(train, grid, duration), features, edges,
                         ["gi", F.col(event).cast("boolean").alias("e"), F.lit(0.0).alias("score")])
    heap = 2 ** (depth + 1) - 1
    feat = -np.ones((n_trees, heap), dtype=np.int64)
    thr = np.zeros((n_trees, heap), dtype=np.int64)
    value = np.zeros((n_trees, heap))
    gains = np.zeros(p)
    stored = 0                                                     # rounds in the column ``score``

    def scores(pdf, bins, rounds):
        leaf = route(bins, feat[stored:rounds], thr[stored:rounds], depth)
        return sum((value[stored + t, leaf[:, t]] for t in range(rounds - stored)), pdf["score"].to_numpy())

    def baseline(rounds):
        """Breslow cumulative hazard on the grid after so many rounds."""

        def cells(pdf, bins):
            yield pdf["gi"].to_numpy().astype(np.int64), [np.exp(np.clip(scores(pdf, bins, rounds), -50, 50)), pdf["e"].to_numpy().astype(np.float64)]

        per_d = histogram_pass(table, cells, n_d, 2)
        risk = _revcumsum(per_d[:, 0], 0)
        return np.cumsum(np.where(risk > 0, per_d[:, 1] / np.maximum(risk, 1e-300), 0.0))

    for r in range(n_trees):
        if r - stored == _ROUNDS_TOGETHER:
            table = with_values(table, "score", lambda pdf, bins, r=r: scores(pdf, bins, r))
            stored = r
        h0 = baseline(r)

        def row_stats(pdf, bins, r=r, h0=h0):
            ef = np.exp(np.clip(scores(pdf, bins, r), -50, 50))
            residual = pdf["e"].to_numpy().astype(np.float64) - h0[pdf["gi"].to_numpy()] * ef
            return np.stack([np.ones_like(residual), residual], axis=1), None

        def row_weights(pdf, n_t, r=r):
            return (uniforms(pdf["user_id"].to_numpy(), np.array([r]), seed) < subsample).astype(np.float64)

        def split_score(hist):                                     # (1, n, p, B, 1, 2)
            left = np.cumsum(hist[..., 0, :], axis=3)
            total = left[:, :, :, -1:]
            nl, sl = left[..., 0], left[..., 1]
            nt, st = total[..., 0], total[..., 1]
            sr, nr = st - sl, nt - nl
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(nl > 0, sl ** 2 / nl, 0) + np.where(nr > 0, sr ** 2 / nr, 0) - \
                    np.where(nt > 0, st ** 2 / nt, 0)
            valid = (nl >= min_leaf) & (nr >= min_leaf)
            score = np.where(valid, gain, -np.inf)
            return score, nt[:, :, 0, 0] >= min_split

        f1, t1, ns = grow_forest(table, p, 1, depth, n_bins, p, 2, row_stats, row_weights, split_score, seed + r)
        feat[r], thr[r] = f1[0], t1[0]
        cnt, res = ns[0, :, 0, 0], ns[0, :, 0, 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            value[r] = learning_rate * np.where(cnt > 0, res / cnt, 0.0)
        # importance: reduction of squared error at each split
        for k in range(heap):
            if feat[r, k] >= 0:
                c = [k, 2 * k + 1, 2 * k + 2]
                g = sum((res[i] ** 2 / cnt[i]) if cnt[i] > 0 else 0.0 for i in c[1:]) - \
                    ((res[k] ** 2 / cnt[k]) if cnt[k] > 0 else 0.0)
                gains[feat[r, k]] += max(g, 0.0)

    forest = Forest(features, edges, depth, feat, thr, {"value": value}, {"n_trees": n_trees, "lr": learning_rate})
    total = gains.sum()
    return BoostedSurvival(forest, grid, baseline(n_trees).tolist(), (gains / total if total > 0 else gains).tolist())


# ================================================================ uplift forest (KL divergence)

def _kl(pt: np.ndarray, pc: np.ndarray) -> np.ndarray:
    eps = 1e-6
    pt, pc = np.clip(pt, eps, 1 - eps), np.clip(pc, eps, 1 - eps)
    return pt * np.log(pt / pc) + (1 - pt) * np.log((1 - pt) / (1 - pc))


@dataclass
class UpliftForest:
    forest: Forest

    def predict(self, bins: np.ndarray) -> dict:
        f = self.forest
        leaf = route(bins, f.feat, f.thr, f.depth)
        vals = f.leaf["uplift"]
        n_t = f.feat.shape[0]
        return {"uplift": sum(vals[t, leaf[:, t]] for t in range(n_t)) / n_t}

    def transform(self, df: DataFrame, keep=("user_id",)) -> DataFrame:
        return score_rows(df, self.forest.features, self.forest.edges, self.predict, ["uplift"], keep)


def fit_uplift_forest(train: DataFrame, features: Sequence[str], n_trees: int = 200, depth: int = 6,
                      min_leaf: int = 100, n_bins: int = 16, mtry: int = 10, seed: int = 42) -> UpliftForest:
    """Uplift random forest with KL-divergence splits; leaf value = control rate - treated rate."""
    features = list(features)
    edges = fit_bins(train, features, n_bins)
    table = binned_table(train, features, edges, [F.col("treatment").cast("double").alias("t"),
                                                  F.col("outcome").cast("double").alias("y")])

    def row_stats(pdf, bins):
        t, y = pdf["t"].to_numpy(), pdf["y"].to_numpy()
        return np.stack([t, t * y, 1 - t, (1 - t) * y], axis=1), None

    def row_weights(pdf, n_t):
        return poisson_weights(uniforms(pdf["user_id"].to_numpy(), np.arange(n_t), seed))

    def split_score(hist):  # (T, n, mtry, B, 1, 4)
        h = hist[..., 0, :]
        left = np.cumsum(h, axis=3)
        total = left[:, :, :, -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            def div(s):
                return _kl(np.where(s[..., 0] > 0, s[..., 1] / s[..., 0], 0), np.where(s[..., 2] > 0, s[..., 3] / s[..., 2], 0))
            n_l, n_r = left[..., 0] + left[..., 2], right[..., 0] + right[..., 2]
            n = n_l + n_r
            gain = (n_l / n) * div(left) + (n_r / n) * div(right) - div(total)
        valid = (n_l >= min_leaf) & (n_r >= min_leaf) & (left[..., 0] > 0) & (left[..., 2] > 0) & \
            (right[..., 0] > 0) & (right[..., 2] > 0)
        return np.where(valid, gain, -np.inf), (total[..., 0] + total[..., 2])[:, :, 0, 0] >= 2 * min_leaf

    feat, thr, ns = grow_forest(table, len(features), n_trees, depth, n_bins, min(mtry, len(features)), 4,
                                row_stats, row_weights, split_score, seed)
    st = ns[:, :, 0, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        rate_t = np.where(st[..., 0] > 0, st[..., 1] / st[..., 0], np.nan)
        rate_c = np.where(st[..., 2] > 0, st[..., 3] / st[..., 2], np.nan)
    uplift = np.nan_to_num(rate_c - rate_t, nan=0.0)
    return UpliftForest(Forest(features, edges, depth, feat, thr, {"uplift": uplift},
                               {"n_trees": n_trees, "depth": depth, "min_leaf": min_leaf, "n_bins": n_bins, "mtry": mtry, "seed": seed}))


# ================================================================ causal forest

@dataclass
class CausalForest:
    forest: Forest

    def predict(self, bins: np.ndarray) -> dict:
        f = self.forest
        leaf = route(bins, f.feat, f.thr, f.depth)
        tau = f.leaf["tau"]
        n_t = f.feat.shape[0]
        effect = sum(tau[t, leaf[:, t]] for t in range(n_t)) / n_t
        return {"uplift": -effect}

    def transform(self, df: DataFrame, keep=("user_id",)) -> DataFrame:
        return score_rows(df, self.forest.features, self.forest.edges, self.predict, ["uplift"], keep)


def fit_causal_forest(train: DataFrame, features: Sequence[str], n_trees: int = 100, depth: int = 6,
                      min_leaf: int = 20, n_bins: int = 16, mtry: int | None = None, sample: float = 0.5,
                      seed: int = 42) -> CausalForest:
    """Honest causal forest on residuals ``y_res`` and ``t_res`` already on ``train``.

    Each tree draws half the rows; half of those choose the splits and the
    other half estimate the leaf effects.
    """
    features = list(features)
    edges = fit_bins(train, features, n_bins)
    table = binned_table(train, features, edges, ["y_res", "t_res"])
    mtry = mtry or max(1, int(math.ceil(math.sqrt(len(features)) + 20)))

    def draws(pdf, n_t):
        ids = pdf["user_id"].to_numpy()
        return uniforms(ids, np.arange(n_t), seed), uniforms(ids, np.arange(n_t) + 100_000, seed)

    def split_rows_stats(pdf, bins):
        ty = (pdf["t_res"] * pdf["y_res"]).to_numpy()
        tt = (pdf["t_res"] ** 2).to_numpy()
        return np.stack([np.ones_like(ty), ty, tt], axis=1), None

    def honest_weights_factory(split_half: bool):
        def weights(pdf, n_t):
            u, v = draws(pdf, n_t)
            inside = u < sample
            return (inside & ((v < 0.5) == split_half)).astype(np.float64)
        return weights

    def split_score(hist):  # (T, n, mtry, B, 1, 3)
        h = hist[..., 0, :]
        left = np.cumsum(h, axis=3)
        total = left[:, :, :, -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            def fit(s):
                return np.where(s[..., 2] > 0, s[..., 1] ** 2 / s[..., 2], 0.0)
            gain = fit(left) + fit(right) - fit(total)
        valid = (left[..., 0] >= min_leaf) & (right[..., 0] >= min_leaf) & (left[..., 2] > 0) & (right[..., 2] > 0)
        return np.where(valid, gain, -np.inf), total[..., 0][:, :, 0, 0] >= 2 * min_leaf

    feat, thr, _ = grow_forest(table, len(features), n_trees, depth, n_bins, min(mtry, len(features)), 3,
                               split_rows_stats, honest_weights_factory(True), split_score, seed)
    est = leaf_histogram(table, feat, thr, depth, 3, split_rows_stats, honest_weights_factory(False))[:, :, 0, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        tau = np.where(est[..., 2] > 0, est[..., 1] / est[..., 2], 0.0)
    return CausalForest(Forest(features, edges, depth, feat, thr, {"tau": tau},
                               {"n_trees": n_trees, "depth": depth, "min_leaf": min_leaf, "n_bins": n_bins, "mtry": mtry,
                                "sample": sample, "seed": seed}))
