"""Histogram trees grown level by level as Spark jobs.

Features are cut once into at most ``n_bins`` quantile bins (an approximate
quantile sketch per feature).  Trees are stored as complete binary heaps:
node ``k`` has children ``2k + 1`` (bin <= threshold) and ``2k + 2``.

Growing one level is one Spark job: every partition routes its rows down the
trees built so far (NumPy, from the small tree arrays shipped with the task),
adds each row's statistics in place to a histogram over (tree, open node,
candidate feature, bin[, duration]) and emits it once.  A ``groupBy`` sums the
partitions' cells, or the driver does where they are few.  The driver receives a histogram whose size
depends on the number of trees, nodes, features and bins, never on the number
of rows, and picks the best split of every open node.  All trees of a forest
grow together, so a depth-4 forest costs five jobs.  The rows of a fit are
stored as blocks, each one value of Arrow data, which a pass reads without
converting them row by row.

Row weights are reproducible hashes of (user_id, tree), so bootstrap samples,
honest halves and boosting subsamples do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.models.common import feature_array, materialise
from retainlab.session import ship_library

MASK64 = (1 << 64) - 1
#: Rows times trees that a task holds at once while it fits, and rows that it scores at once.
_ROW_TREES = 500_000
_SCORED_TOGETHER = 2_000
#: Numbers of a histogram that each task sends to the driver without a shuffle (160 kB).
_FEW_NUMBERS = 20_000
#: The only column of a table of blocks.
_BLOCK = "block"


# ---------------------------------------------------------------- binning

def fit_bins(train: DataFrame, features: Sequence[str], n_bins: int = 16) -> list[list[float]]:
    """Distinct approximate quantile edges per feature (one aggregate job)."""
    probs = [i / n_bins for i in range(1, n_bins)]
    aggs = [F.percentile_approx(F.coalesce(F.col(f).cast("double"), F.lit(0.0)), probs, 1000).alias(f"_{i}")
            for i, f in enumerate(features)]
    row = train.agg(*aggs).first()
    return [sorted(set(float(x) for x in (row[f"_{i}"] or []))) for i in range(len(features))]


def bin_values(values: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """(rows x features) bins of rows of feature values: the count of edges strictly below the value (right-closed bins)."""
    x = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(edges))
    small = np.uint8 if max(map(len, edges), default=0) < 256 else np.uint16
    return np.array([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], dtype=small).reshape(len(edges), len(values)).T


# ---------------------------------------------------------------- hashing and routing

def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(MASK64)
    x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & np.uint64(MASK64)
    x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & np.uint64(MASK64)
    return x ^ (x >> np.uint64(31))


def uniforms(ids: np.ndarray, streams: np.ndarray, seed: int) -> np.ndarray:
    """(rows x streams) reproducible uniforms in [0, 1) from row ids and stream numbers."""
    with np.errstate(over="ignore"):
        a = mix64(ids.astype(np.uint64)[:, None] * np.uint64(1_000_003) + streams.astype(np.uint64)[None, :]
                  + np.uint64(seed * 7919 + 17))
    return (a >> np.uint64(11)).astype(np.float64) / float(1 << 53)


_POISSON1 = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1)) for k in range(0, 8)])


def poisson_weights(u: np.ndarray) -> np.ndarray:
    """Bootstrap multiplicities (Poisson with mean 1) from uniforms."""
    return np.searchsorted(_POISSON1, u, side="right").astype(np.float64)


def route(bins: np.ndarray, feat: np.ndarray, thr: np.ndarray, depth: int) -> np.ndarray:
    """Heap node of every (row, tree) after ``depth`` levels; rows stop at leaves (feature -1)."""
    m, t = bins.shape[0], feat.shape[0]
    node = np.zeros((m, t), dtype=np.int64)
    by_feature, row = bins.T.ravel(), np.arange(m)[:, None]
    root = np.arange(t)[None, :] * feat.shape[1]
    for _ in range(depth):
        f = np.take(feat, root + node)
        go_right = np.take(by_feature, np.maximum(f, 0) * m + row) > np.take(thr, root + node)
        node = np.where(f >= 0, 2 * node + 1 + go_right, node)
    return node


def leaf_of(bins: np.ndarray, feat: np.ndarray, thr: np.ndarray, max_depth: int) -> np.ndarray:
    return route(bins, feat, thr, max_depth)


# ---------------------------------------------------------------- one histogram pass

def histogram_pass(data: DataFrame, cell_fn: Callable[[pd.DataFrame, np.ndarray], Iterator[tuple[np.ndarray, Sequence[np.ndarray]]]],
                   n_cells: int, n_values: int, together: int = 10_000) -> np.ndarray:
    """Sum values into cells over all rows of ``data``; returns (n_cells, n_values) on the driver.

    ``data`` has a column ``bins`` and others, or is a ``binned_table``.
    ``cell_fn`` takes the other columns and the bins of at most ``together``
    rows and yields cell numbers with their ``n_values`` arrays of values.  A
    task adds them up in place, so its memory depends on the cells and on
    ``together``, not on its rows, and it emits each cell once.  Small
    histograms are added up on the driver, which spares each pass a shuffle.
    """
    value_cols = [f"v{i}" for i in range(n_values)]

    def added_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((n_values, n_cells))
        for batch in unpacked(batches):
            for part in (batch.slice(i, together) for i in range(0, batch.num_rows, together)):
                for cells, values in cell_fn(_other_columns(part), _bins_matrix(part)):
                    if len(cells):
                        first, last = int(cells.min()), int(cells.max())
                        for total, value in zip(sums, values):
                            total[first:last + 1] += np.bincount(cells - first, value)
        return sums

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([added_up(batches).tobytes()], pa.binary())], names=["sums"])

    def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = added_up(batches)
        found = np.flatnonzero(sums.any(axis=0))
        for some in (found[i:i + 100_000] for i in range(0, len(found), 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array(total[some]) for total in sums]], names=["k", *value_cols])

    ship_library(data.sparkSession)
    if n_cells * n_values <= _FEW_NUMBERS:
        out = np.zeros((n_values, n_cells))
        for part in data.mapInArrow(whole, "sums binary").toArrow()["sums"]:
            out += np.frombuffer(part.as_buffer()).reshape(out.shape)
        return out.T
    schema = "k long, " + ", ".join(f"{c} double" for c in value_cols)
    table = data.mapInArrow(by_cell, schema).groupBy("k").agg(*[F.sum(c).alias(c) for c in value_cols]).toArrow()
    out = np.zeros((n_cells, n_values))
    for i, c in enumerate(value_cols):
        out[table["k"].to_numpy(), i] = table[c].to_numpy()
    return out


def _bins_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """(rows x features) bins, those of a feature side by side in memory."""
    return np.asfortranarray(batch.column("bins").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))


def _other_columns(batch: pa.RecordBatch) -> pd.DataFrame:
    return batch.select([c for c in batch.schema.names if c != "bins"]).to_pandas()


def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows as one block, a single value in Arrow's stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=[_BLOCK])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of rows, from blocks or as they are."""
    for batch in batches:
        if batch.schema.names == [_BLOCK]:
            for block in batch.column(0):
                yield from pa.ipc.open_stream(block.as_buffer())
        else:
            yield batch


def candidate_features(n_trees: int, n_nodes: int, n_features: int, mtry: int, level: int, seed: int) -> np.ndarray:
    """(trees x nodes x mtry) feature numbers sampled without replacement per node, reproducibly."""
    rng = np.random.default_rng([seed, level])
    if mtry >= n_features:
        return np.broadcast_to(np.arange(n_features), (n_trees, n_nodes, n_features)).copy()
    keys = rng.random((n_trees, n_nodes, n_features))
    return np.argsort(keys, axis=2)[:, :, :mtry]


def _rows_together(n_trees: int) -> int:
    """Rows that a task takes at once, so that rows times trees stay bounded."""
    return max(1, _ROW_TREES // n_trees)


@dataclass
class Forest:
    """Heap arrays of a fitted ensemble plus per-leaf payloads."""
    features: list[str]
    edges: list[list[float]]
    depth: int
    feat: np.ndarray            # (trees, heap) feature number, -1 for a leaf
    thr: np.ndarray             # (trees, heap) bin threshold
    leaf: dict = field(default_factory=dict)   # payload arrays indexed (tree, heap, ...)
    meta: dict = field(default_factory=dict)

    def to_json(self) -> dict:
        return {"features": self.features, "edges": self.edges, "depth": self.depth,
                "feat": self.feat.tolist(), "thr": self.thr.tolist(),
                "leaf": {k: np.asarray(v).tolist() for k, v in self.leaf.items()}, "meta": self.meta}

    @staticmethod
    def from_json(d: dict) -> "Forest":
        return Forest(d["features"], d["edges"], d["depth"], np.array(d["feat"], dtype=np.int64),
                      np.array(d["thr"], dtype=np.int64), {k: np.array(v) for k, v in d["leaf"].items()}, d["meta"])


def grow_forest(data: DataFrame, n_features: int, n_trees: int, depth: int, n_bins: int, mtry: int,
                n_stats: int, row_stats: Callable[[pd.DataFrame, np.ndarray], tuple[np.ndarray, np.ndarray | None]],
                row_weights: Callable[[pd.DataFrame, int], np.ndarray],
                split_score: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
                seed: int = 42, stat_axis: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow ``n_trees`` trees level by level; returns (feat, thr, node_stats).

    ``node_stats`` (trees, heap, stat_axis, n_stats) holds the summed
    statistics of every node, leaves included, read from the level
    histograms, so leaf values need no further pass over the rows.

    ``row_stats(pdf, bins)`` gives each row's statistics, shape (rows, n_stats), and
    its slot on an extra histogram axis of length ``stat_axis`` (the duration
    of a survival row), or None when ``stat_axis`` is 1.
    ``row_weights(pdf, trees)`` gives (rows, trees) sampling weights.
    ``split_score(hist)`` takes the histogram of one level, shape
    (trees, nodes, mtry, bins, stat_axis, n_stats), and returns the score of
    splitting after each bin (-inf when not allowed) and whether the node may
    split at all.
    """
    heap = 2 ** (depth + 1) - 1
    feat = -np.ones((n_trees, heap), dtype=np.int64)
    thr = np.zeros((n_trees, heap), dtype=np.int64)
    open_nodes = np.zeros((n_trees, heap), dtype=bool)
    open_nodes[:, 0] = True
    node_stats = np.zeros((n_trees, heap, stat_axis, n_stats))
    for level in range(depth):
        first, n_level = 2 ** level - 1, 2 ** level
        if not open_nodes[:, first:first + n_level].any():
            break
        cand = candidate_features(n_trees, n_level, n_features, mtry, level, seed)
        k_mtry = cand.shape[2]
        f_snap, t_snap, o_snap = feat.copy(), thr.copy(), open_nodes.copy()

        def cells(pdf, bins, level=level, first=first, n_level=n_level, cand=cand, k_mtry=k_mtry,
                  f_snap=f_snap, t_snap=t_snap, o_snap=o_snap):
            node = route(bins, f_snap, t_snap, level)            # (m, T)
            w = row_weights(pdf, n_trees)                          # (m, T)
            stats, slot = row_stats(pdf, bins)                     # (m, S), (m,)
            at_level = (node >= first) & (node < first + n_level)
            ti = np.arange(n_trees)[None, :]
            live = at_level & (w > 0) & o_snap[ti, np.where(at_level, node, 0)]
            rows, trees = np.nonzero(live)
            local = node[rows, trees] - first
            vals = np.ascontiguousarray((stats[rows] * w[rows, trees][:, None]).T)
            at = trees * n_level + local                           # node among those of the level
            start = at * (n_bins * stat_axis) + (0 if slot is None else slot[rows])
            for j in range(k_mtry):
                # Without a draw of candidates, every node looks at feature j.
                b = bins[:, j][rows] if k_mtry == n_features else bins[rows, np.take(cand[:, :, j], at)]
                yield start + (b if stat_axis == 1 else b * np.int64(stat_axis)), vals
                start += n_trees * n_level * n_bins * stat_axis

        hist = histogram_pass(data, cells, n_trees * n_level * k_mtry * n_bins * stat_axis, n_stats, _rows_together(n_trees))
        hist = np.moveaxis(hist.reshape(k_mtry, n_trees, n_level, n_bins, stat_axis, n_stats), 0, 2)
        totals = hist[:, :, 0].sum(axis=2)                         # (T, n, A, S)
        opened = open_nodes[:, first:first + n_level]
        node_stats[:, first:first + n_level][opened] = totals[opened]
        score, can_split = split_score(hist)                     # (T, n, mtry, bins), (T, n)
        flat = score.reshape(n_trees, n_level, -1)
        best = np.argmax(flat, axis=2)
        best_score = np.take_along_axis(flat, best[:, :, None], axis=2)[:, :, 0]
        split = can_split & np.isfinite(best_score) & (best_score > 0)
        for t in range(n_trees):
            for j in range(n_level):
                k = first + j
                if not open_nodes[t, k]:
                    continue
                open_nodes[t, k] = False
                if split[t, j] and level < depth:
                    slot, bin_ = divmod(int(best[t, j]), n_bins)
                    feat[t, k] = int(cand[t, j, slot])
                    thr[t, k] = bin_
                    left = hist[t, j, slot, :bin_ + 1].sum(axis=0)
                    node_stats[t, 2 * k + 1] = left
                    node_stats[t, 2 * k + 2] = totals[t, j] - left
                    if level + 1 < depth:
                        open_nodes[t, 2 * k + 1] = True
                        open_nodes[t, 2 * k + 2] = True
    return feat, thr, node_stats


def leaf_histogram(data: DataFrame, feat: np.ndarray, thr: np.ndarray, depth: int, n_stats: int,
                   row_stats: Callable[[pd.DataFrame, np.ndarray], tuple[np.ndarray, np.ndarray | None]],
                   row_weights: Callable[[pd.DataFrame, int], np.ndarray], stat_axis: int = 1) -> np.ndarray:
    """Summed statistics per (tree, heap node reached as a leaf, stat_axis): one more job."""
    n_trees, heap = feat.shape

    def cells(pdf, bins):
        node = route(bins, feat, thr, depth)
        w = row_weights(pdf, n_trees)
        stats, slot = row_stats(pdf, bins)
        rows, trees = np.nonzero(w > 0)
        keys = trees * heap + node[rows, trees]
        yield (keys if slot is None else keys * stat_axis + slot[rows],
               np.ascontiguousarray((stats[rows] * w[rows, trees][:, None]).T))

    out = histogram_pass(data, cells, n_trees * heap * stat_axis, n_stats, _rows_together(n_trees))
    return out.reshape(n_trees, heap, stat_axis, n_stats)


def binned_table(df: DataFrame, features: Sequence[str], edges, keep: Sequence[str]) -> DataFrame:
    """Materialised blocks of ``user_id, bins`` plus the columns a fit needs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pa.FixedSizeListArray.from_arrays(pa.array(bin_values(batch.column("bins"), edges).ravel()), len(edges))
            yield packed(batch.set_column(batch.schema.get_field_index("bins"), "bins", bins))

    ship_library(df.sparkSession)
    rows = df.select("user_id", feature_array(features).alias("bins"), *keep)
    return materialise(rows.mapInArrow(pack, f"{_BLOCK} binary"))


def with_values(table: DataFrame, name: str, value_fn: Callable[[pd.DataFrame, np.ndarray], np.ndarray]) -> DataFrame:
    """A materialised copy of a ``binned_table`` whose column ``name`` holds ``value_fn(other columns, bins)``."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            values = pa.array(value_fn(_other_columns(batch), _bins_matrix(batch)))
            yield packed(batch.set_column(batch.schema.get_field_index(name), name, values))

    return materialise(table.mapInArrow(change, table.schema))


def score_rows(df: DataFrame, features: Sequence[str], edges, score_fn: Callable[[np.ndarray], dict],
               out_cols: Sequence[str], keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Apply a fitted ensemble to every row with an Arrow batch function (trees travel with the task)."""
    rows = df.select(*keep, feature_array(features).alias("values"))
    schema = ", ".join([f"{k} {dict(df.dtypes)[k]}" for k in keep] + [f"{c} double" for c in out_cols])

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _SCORED_TOGETHER) for i in range(0, batch.num_rows, _SCORED_TOGETHER)):
                res = score_fn(bin_values(part.column("values"), edges))
                yield pa.RecordBatch.from_arrays([*[part.column(k) for k in keep], *[pa.array(res[c], pa.float64()) for c in out_cols]],
                                                 names=[*keep, *out_cols])

    ship_library(rows.sparkSession)
    return rows.mapInArrow(per_partition, schema)
