"""The learners that one task fits on a bounded table of labelled rows.

A settings search needs hundreds of fits on the same few thousand labelled rows. Each
fit is a task of its own, so the search spreads over the cluster and a lost executor
costs only its running fits. A fitted model is a dict of arrays: medians that fill
missing values, and either coefficients or the nodes of all trees. It is small, so
Spark can score tables of any size with it.

Rows may ride along unlabelled: they have no part in the fit and are scored by it.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

BINS = 32
# Open nodes whose split sums are held at once.
NODES_AT_ONCE = 256
PENALTY = 1.0


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(log_odds, -500, 500)))


def as_bytes(model: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, **model)
    return out.getvalue()


def from_bytes(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return {name: arrays[name] for name in arrays.files}


def medians(x: np.ndarray) -> np.ndarray:
    """Exact median of each column's known values, 0 where none is known."""
    known = ~np.isnan(x)
    return np.array([np.median(x[k, i]) if k.any() else 0.0 for i, k in enumerate(known.T)])


def filled(x: np.ndarray, fill: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(x), fill, x)


# ------------------------------------------------------------------ logistic regression

def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, inverse_penalty: float,
                 iterations: int) -> dict[str, np.ndarray]:
    """L2-regularized logistic regression on standardized columns, by damped Newton steps."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-12] = 1.0
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1], 1.0 / inverse_penalty), 0.0)

    def loss(b):
        odds = z @ b
        return weight @ (np.logaddexp(0.0, odds) - y * odds) + 0.5 * ridge @ b**2

    beta = np.zeros(z.shape[1])
    now = loss(beta)
    for _ in range(iterations):
        p = chance(z @ beta)
        slope = z.T @ (weight * (p - y)) + ridge * beta
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        while loss(beta - step) > now and np.abs(step).max() > 1e-10:
            step = step / 2
        beta = beta - step
        now = loss(beta)
        if np.abs(step).max() < 1e-8:
            break
    return {"coefficient": beta[:-1], "mean": mean, "scale": scale, "intercept": beta[-1:]}


# ------------------------------------------------------------------ trees

def binned(x: np.ndarray, labelled: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bins of each column's values, a row per column, and its upper bin edges, which the labelled rows set."""
    bins, edges = np.empty(x.shape[::-1], dtype=np.uint8), []
    for i in range(x.shape[1]):
        values = np.unique(x[:labelled, i])
        if len(values) > BINS:
            values = np.unique(np.quantile(x[:labelled, i], np.linspace(0, 1, BINS + 1)[1:-1]))
            edges.append(values)
        else:
            edges.append((values[1:] + values[:-1]) / 2)
        bins[i] = np.searchsorted(edges[-1], x[:, i], side="left")
    return bins, edges


@dataclass(frozen=True)
class Flags:
    """Columns of two bins that are added up together, as each row has one code for all of them."""

    columns: np.ndarray
    codes: np.ndarray
    low: np.ndarray  # a row per code and a column per flag: 1 where the code has the flag's lower bin


def bundled(bins: np.ndarray) -> list[Flags]:
    """The columns of two bins, put together as long as their codes fit a byte.

    Indicators of missing values and of categories seldom occur in many combinations, so a
    few codes stand for dozens of columns.
    """
    out, columns, codes = [], [], np.zeros(bins.shape[1], dtype=np.int64)

    def close():
        low = np.zeros((codes.max() + 1, len(columns)))
        low[codes] = bins[columns].T == 0
        out.append(Flags(np.array(columns), codes.astype(np.uint8), low))

    for column in np.flatnonzero(bins.max(axis=1) <= 1):
        both = codes * 2 + bins[column]
        seen = np.bincount(both) > 0
        if seen.sum() > 256:
            close()
            columns, both = [], bins[column].astype(np.int64)
            seen = np.bincount(both) > 0
        columns, codes = [*columns, column], (np.cumsum(seen) - 1)[both]
    if columns:
        close()
    return out


def exact(values: np.ndarray, bits: int = 52) -> np.ndarray:
    """The values, rounded in their last digits so that any sums and differences of them are exact in so many bits."""
    most = np.abs(values).sum()
    unit = 2.0 ** (np.ceil(np.log2(most)) - bits) if most > 0 else 1.0
    return np.round(values / unit) * unit


def packed(slope: np.ndarray, curve: np.ndarray, copies: np.ndarray, marks: bool
           ) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Numbers to add up for each row, and what gives the sums of slopes, curves and copies back.

    A count takes the high digits of a number and another sum its low digits, so there is
    less to add up. With ``marks``, two counts tell everything.
    """
    if marks:
        one, step = slope < 0, 2.0 ** 26
        low, high = (curve[rows].max(initial=0.0) for rows in (~one & (copies > 0), one & (copies > 0)))

        def counts(sums):
            ones = np.floor(sums[0] / step)
            n = sums[0] - ones * step
            return -high * ones, low * (n - ones) + high * ones, n

        return (copies * (1 + one * step))[None], counts
    most = (curve * copies).sum()
    step = 2.0 ** (np.floor(np.log2(most)) + 2) if most > 0 else 1.0
    fine = exact(curve * copies, 50 - int(np.ceil(np.log2(copies.sum() + 1))))

    def parts(sums):
        n = np.floor(sums[1] / step)
        return sums[0], sums[1] - n * step, n

    return np.stack([exact(slope * copies), fine + copies * step]), parts


def split_sums(bins: np.ndarray, columns: np.ndarray, values: np.ndarray, rows: np.ndarray,
               node: np.ndarray) -> np.ndarray:
    """Sums of each of the values up to every bin, by value, looked-at column, node and bin.

    ``columns`` has a row per look and a column per node, and ``node`` is the node of each of ``rows``.
    One column is added up at a time, so that its sums stay in the processor's cache.
    """
    looks, nodes = columns.shape
    own = (columns != columns[:, :1]).any()
    place, weights = node * BINS, values[:, rows]
    out = np.empty((len(values), looks, nodes * BINS))
    for k, column in enumerate(columns):
        cell = place + (bins[column[node], rows] if own else bins[column[0]].take(rows))
        for sums, weight in zip(out, weights):
            sums[k] = np.bincount(cell, weight, nodes * BINS)
    return out.reshape(len(values), looks, nodes, BINS).cumsum(axis=3)


def flag_sums(flags: Flags, values: np.ndarray, rows: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of each of the values in the lower bin of every flag, by value, node and flag."""
    codes = len(flags.low)
    cell = node * codes + flags.codes.take(rows)
    return np.stack([np.bincount(cell, weight, nodes * codes).reshape(nodes, codes) @ flags.low for weight in values[:, rows]])


def grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, copies: np.ndarray, depth: int | None,
         min_leaf: int, min_split: int = 2, penalty: float = 0.0, columns_per_split: int | None = None,
         rng: np.random.Generator | None = None, marks: bool = False, some: np.ndarray | None = None,
         flags: Sequence[Flags] = ()) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """One tree that lowers a loss of the given first and second derivatives, and each row's leaf.

    A row counts ``copies`` times; rows with 0 only ride along. A node's value is the best
    constant for its rows, and its right child follows its left child. The tree looks at the
    columns ``some``, all by default, and ``flags`` are those that are added up together.
    Where all nodes look at the same columns, only the smaller child's rows are added up: the
    other has the rest of its parent's sums. With ``marks``, every row's own best constant is
    0 or 1, so a node with only one of them has nothing to gain, and rows with the same
    constant have the same derivatives.
    """
    some = np.arange(len(bins)) if some is None else some
    width = min(columns_per_split or len(some), len(some))
    shared = width == len(some)
    wide = np.setdiff1d(some, np.concatenate([f.columns for f in flags])) if flags else some
    # Adding up all columns costs less than looking up many drawn ones for each row.
    whole = shared or width > len(wide) + len(flags)
    starts = np.arange(width) * BINS
    if whole:
        layout = np.concatenate([wide, *[f.columns for f in flags]])
        place = np.zeros(len(bins), dtype=np.int64)
        place[layout] = np.arange(len(layout))
        starts = np.concatenate([np.arange(len(wide)) * BINS, len(wide) * BINS + np.arange(len(layout) - len(wide))])
    values, parts = packed(slope, curve, copies, marks)
    used = copies > 0
    sums = np.stack(parts(values.sum(axis=1)))[None]
    feature, cut, left, gain = (np.array([v]) for v in (-1, 0, -1, 0.0))
    leaf = np.zeros(bins.shape[1], dtype=np.int64)
    waiting = [(0, np.array([0]), None)]
    while waiting:
        level, nodes, above = waiting.pop()
        if depth is not None and level >= depth:
            continue
        if not shared:  # each node looks at columns of its own
            drawn = rng.random((len(nodes), len(some)))
            open_ = sums[nodes, 2] >= max(min_split, 2 * min_leaf)
            if marks:
                open_ &= (sums[nodes, 0] < 0) & (sums[nodes, 0] + sums[nodes, 1] > 0)
            nodes = nodes[open_]
            if not len(nodes):
                continue
            columns = some[drawn[open_].argpartition(width, axis=1)[:, :width]]
        else:
            columns = np.broadcast_to(some, (len(nodes), width))
        summed = np.arange(len(nodes))
        if above is not None:
            summed = summed[::2] + (sums[nodes[::2], 2] > sums[nodes[1::2], 2])
        rank = np.full(len(feature), -1)
        rank[nodes[summed]] = np.arange(len(summed))
        node = rank[leaf]
        rows = np.flatnonzero((node >= 0) & used)
        node = node[rows]
        looks = np.broadcast_to(wide[:, None], (len(wide), len(summed))) if whole else columns.T
        found = split_sums(bins, looks, values, rows, node).transpose(0, 2, 1, 3).reshape(len(values), len(summed), -1)
        if flags and whole:
            found = np.concatenate([found, *[flag_sums(f, values, rows, node, len(summed)) for f in flags]], axis=2)
        if above is not None:
            both = np.empty((len(values), len(nodes), found.shape[2]))
            both[:, summed], both[:, summed ^ 1] = found, above - found
            found = both
        g, h, n = parts(found)
        g_all, h_all, n_all = sums[nodes].T[:, :, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            better = g**2 / (h + penalty) + (g_all - g)**2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
        better[(n < min_leaf) | (n_all - n < min_leaf) | ~np.isfinite(better)] = 0.0
        each = np.arange(len(nodes))
        top = np.maximum.reduceat(better, starts, axis=1)
        top = top[each[:, None], place[columns]] if whole else top
        look = top.argmax(axis=1)
        most = top[each, look]
        split = np.flatnonzero((most > 1e-9) & (n_all.ravel() >= min_split))
        if not len(split):
            continue
        first = len(feature) + 2 * np.arange(len(split))
        parents, column = nodes[split], columns[split, look[split]]
        begin = starts[place[column] if whole else look[split]]
        cells = np.minimum(begin[:, None] + np.arange(BINS), better.shape[1] - 1)
        at = (better[split[:, None], cells] == most[split, None]).argmax(axis=1)
        feature[parents], cut[parents], left[parents], gain[parents] = column, at, first, most[split]
        low = np.stack([v[split, begin + at] for v in (g, h, n)], axis=1)
        sums = np.concatenate([sums, np.stack([low, sums[parents] - low], axis=1).reshape(-1, 3)])
        blank = np.full(2 * len(split), -1)
        feature, cut, left = (np.concatenate([v, blank]) for v in (feature, cut, left))
        gain = np.concatenate([gain, np.zeros(2 * len(split))])
        moved = np.flatnonzero(left[leaf] >= 0)
        at = leaf[moved]
        leaf[moved] = left[at] + (bins[feature[at], moved] > cut[at])
        children = np.arange(first[0], len(feature))
        for i in range(0, len(children), NODES_AT_ONCE):
            rest = found[:, split[i // 2:(i + NODES_AT_ONCE) // 2]] if shared else None
            waiting.append((level + 1, children[i:i + NODES_AT_ONCE], rest))
    value = -sums[:, 0] / np.maximum(sums[:, 1] + penalty, 1e-12)
    return {"feature": feature, "cut": cut, "left": left, "gain": gain, "value": value}, leaf


def joined(trees: list[dict[str, np.ndarray]], edges: list[np.ndarray], columns: np.ndarray) -> dict[str, np.ndarray]:
    """All trees in one node table, with features as columns of the whole table and cuts as values."""
    sizes = [len(t["feature"]) for t in trees]
    roots = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    shift = np.repeat(roots, sizes)
    whole = {name: np.concatenate([t[name] for t in trees]) for name in trees[0]}
    inner = whole["feature"] >= 0
    threshold = np.zeros(len(inner))
    threshold[inner] = [edges[f][c] for f, c in zip(whole["feature"][inner], whole["cut"][inner])]
    return {"root": roots, "feature": np.where(inner, columns[whole["feature"]], -1), "threshold": threshold,
            "left": np.where(inner, whole["left"] + shift, -1), "value": whole["value"], "gain": whole["gain"]}


def fit_boosted(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int, rate: float, depth: int,
                min_leaf: int, row_share: float, column_share: float, seed: int) -> tuple[dict, np.ndarray]:
    """Gradient-boosted trees for the logistic loss, and the log-odds of all rows."""
    rng = np.random.default_rng(seed)
    labelled = len(y)
    columns = np.flatnonzero(np.ptp(x[:labelled], axis=0) > 0)
    bins, edges = binned(x[:, columns], labelled)
    flags = bundled(bins) if len(columns) else []
    rate_all = np.clip(np.average(y, weights=weight), 1e-6, 1 - 1e-6)
    start = np.log(rate_all / (1 - rate_all))
    grown = [{"feature": np.array([-1]), "cut": np.array([0]), "left": np.array([-1]), "gain": np.zeros(1),
              "value": np.array([start])}]
    odds = np.full(len(x), start)
    slope, curve, copies = np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x))
    for _ in range(trees if len(columns) else 0):
        p = chance(odds[:labelled])
        slope[:labelled], curve[:labelled] = weight * (p - y), weight * p * (1 - p)
        copies[:labelled] = 1.0 if row_share >= 1 else rng.random(labelled) < row_share
        some = np.sort(rng.permutation(len(columns))[:max(1, round(column_share * len(columns)))])
        tree, leaf = grow(bins, slope, curve, copies, depth, min_leaf, penalty=PENALTY, some=some, flags=flags)
        tree["value"] = tree["value"] * rate
        odds += tree["value"][leaf]
        grown.append(tree)
    return joined(grown, edges, columns), odds


def fit_forest(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int, depth: int | None, min_split: int,
               min_leaf: int, columns_per_split: str, balanced: bool, seed: int) -> tuple[dict, np.ndarray]:
    """A random forest whose trees vote with chances, and the chances of all rows."""
    rng = np.random.default_rng(seed)
    labelled = len(y)
    columns = np.flatnonzero(np.ptp(x[:labelled], axis=0) > 0)
    if not len(columns):
        columns = np.array([0])
    bins, edges = binned(x[:, columns], labelled)
    flags = bundled(bins)
    share = len(columns) ** 0.5 if columns_per_split == "sqrt" else float(columns_per_split) * len(columns)
    chances, grown = np.zeros(len(x)), []
    slope, curve, copies = np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x))
    for _ in range(trees):
        copies[:labelled] = np.bincount(rng.integers(0, labelled, labelled), minlength=labelled)
        w = weight
        if balanced:
            ones = copies[:labelled] @ y
            w = weight * np.where(y == 1, labelled / (2 * max(ones, 1)), labelled / (2 * max(labelled - ones, 1)))
        slope[:labelled], curve[:labelled] = -w * y, w
        tree, leaf = grow(bins, slope, curve, copies, depth, min_leaf, min_split,
                          columns_per_split=max(1, int(share)), rng=rng, marks=True, flags=flags)
        tree["value"] = tree["value"] / trees
        chances += tree["value"][leaf]
        grown.append(tree)
    return joined(grown, edges, columns) | {"votes": np.ones(1)}, chances


# ------------------------------------------------------------------ scores and their parts

def with_covers(model: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """The model with the number of training rows ``x`` that pass each node of its trees."""
    if "coefficient" in model:
        return model
    cover = np.zeros(len(model["feature"]))
    cover[model["root"]] = len(x)
    walk(model, filled(x, model["fill"]), lambda rows, at, after: np.add.at(cover, after, 1))
    return model | {"cover": cover}


def contributions(model: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, float]:
    """Shapley values of the columns in each row's score, and the score with nothing known.

    Scores are log-odds, those of a forest chances. With only some columns known, a split
    on an unknown one averages its branches by their training rows, and a linear model
    takes the column's training mean.
    """
    x = filled(x, model["fill"])
    if "coefficient" in model:
        return (x - model["mean"]) / model["scale"] * model["coefficient"], float(model["intercept"][0])
    parts, shared = np.zeros(x.shape), 0.0
    for root in model["root"]:
        shared += _tree_parts(model, int(root), x, parts)
    return parts, shared


def _tree_parts(model: dict[str, np.ndarray], root: int, x: np.ndarray, parts: np.ndarray) -> float:
    """Adds one tree's Shapley values to ``parts`` and returns its value with nothing known.

    A Shapley value is an integral, over the chance ``t`` that any other column is known, of
    what knowing the column changes. Below a leaf's path that is a polynomial in ``t``, so a
    few Gauss points give it exactly. Going down, ``reached`` holds the chance at each point
    that a row gets to a node; coming back, each split credits its column.
    """
    feature, left, cover, value = (model[name] for name in ("feature", "left", "cover", "value"))
    depth, level = 0, np.array([root])
    while len(level := level[feature[level] >= 0]):
        depth, level = depth + 1, np.concatenate([left[level], left[level] + 1])
    if not depth:
        return float(value[root])
    t, weight = np.polynomial.legendre.leggauss((min(depth, x.shape[1]) + 1) // 2)
    t, weight = (t + 1) / 2, weight / 2

    def visit(node: int, reached: np.ndarray, share: float, seen: dict) -> tuple[np.ndarray, float]:
        column = feature[node]
        if column < 0:
            return value[node] * reached, value[node] * share
        unknown, known, credited, factor = seen.get(column, (1.0, 1.0, 0.0, 1.0))
        right = x[:, column] > model["threshold"][node]
        total, shared = 0.0, 0.0
        for child, here in ((left[node], ~right), (left[node] + 1, right)):
            if not cover[child]:  # no training row came here: nothing to average
                continue
            part = cover[child] / cover[node]
            low, high = unknown * part, known * here
            chance_here = low * (1 - t) + high[:, None] * t
            credit = (high[:, None] - low) / chance_here
            below, mean = visit(child, reached * (chance_here / factor), share * part,
                                seen | {column: (low, high, credit, chance_here)})
            parts[:, column] += ((credit - credited) * below) @ weight
            total, shared = total + below, shared + mean
        return total, shared

    return float(visit(root, np.ones((len(x), len(t))), 1.0, {})[1])


def walk(model: dict[str, np.ndarray], x: np.ndarray, step=None) -> np.ndarray:
    """The sum of the leaf values that each row reaches; ``step`` sees every move."""
    total = np.zeros(len(x))
    for root in model["root"]:
        node = np.full(len(x), root)
        rows = np.flatnonzero(model["feature"][node] >= 0)
        while len(rows):
            at = node[rows]
            after = model["left"][at] + (x[rows, model["feature"][at]] > model["threshold"][at])
            if step is not None:
                step(rows, at, after)
            node[rows] = after
            rows = rows[model["feature"][after] >= 0]
        total += model["value"][node]
    return total


def predict(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Each row's chance of label 1."""
    x = filled(x, model["fill"])
    if "coefficient" in model:
        return chance((x - model["mean"]) / model["scale"] @ model["coefficient"] + model["intercept"][0])
    total = walk(model, x)
    return np.clip(total, 0.0, 1.0) if "votes" in model else chance(total)


def as_log_odds(parts: np.ndarray, shared: float) -> tuple[np.ndarray, float]:
    """Contributions to a chance, stretched so that they add up to its log-odds.

    Chances of exactly 0 or 1 are taken as 1e-12 away from them.
    """
    def log_odds(p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return np.log(p) - np.log1p(-p)

    moved = parts.sum(axis=1)
    still = np.abs(moved) < 1e-12
    stretch = np.where(still, 1 / np.clip(shared * (1 - shared), 1e-12, None),
                       (log_odds(shared + moved) - log_odds(shared)) / np.where(still, 1.0, moved))
    return parts * stretch[:, None], float(log_odds(shared))


def average_precision(y: np.ndarray, score: np.ndarray) -> float | None:
    """Step-wise area under the precision-recall curve; tied scores form one step."""
    if not y.sum():
        return None
    order = np.argsort(-score, kind="stable")
    last = np.append(np.diff(score[order]) != 0, True)
    found = np.cumsum(y[order])[last]
    taken = np.flatnonzero(last) + 1
    return float((np.diff(found, prepend=0) / y.sum()) @ (found / taken))
