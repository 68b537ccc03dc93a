"""Model families: the settings that a search may draw, and how one setting is fitted.

Settings that the learners here have no equivalent for are left out; a number of
leaves becomes the depth of a full tree with about as many leaves.
"""

from __future__ import annotations

import json
import math
import random
from dataclasses import dataclass
from typing import Any

import numpy as np

from retentio.modeling import learners


@dataclass(frozen=True)
class Family:
    name: str
    space: dict[str, list]
    draws: int

    def grid_size(self) -> int:
        return math.prod(len(v) for v in self.space.values())

    def sample(self, draws: int, seed: int) -> list[dict[str, Any]]:
        """Distinct settings drawn without replacement from the grid, fixed by the seed."""
        size = self.grid_size()
        picks = random.Random(seed).sample(range(size), min(draws, size))
        keys = list(self.space)
        out = []
        for idx in picks:
            setting = {}
            for k in reversed(keys):
                vals = self.space[k]
                idx, r = divmod(idx, len(vals))
                setting[k] = vals[r]
            out.append({k: setting[k] for k in keys})
        return out

    def fit(self, params: dict[str, Any], x: np.ndarray, y: np.ndarray, seed: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Fits the first ``len(y)`` rows of ``x``; returns the model and scores that rank all rows.

        Medians fill missing values and come from the labelled rows alone, as do class weights.
        """
        fill = learners.medians(x[:len(y)])
        x = learners.filled(x, fill)
        balanced = params.get("class_weight") == "balanced"
        weight = np.where(y == 1, float(params.get("scale_pos_weight", 1)), 1.0)
        if balanced and self.name != "random_forest":  # a forest balances each tree's own rows
            weight = len(y) / (2 * np.maximum(np.where(y == 1, y.sum(), len(y) - y.sum()), 1))
        if self.name == "logistic_regression":
            model = learners.fit_logistic(x[:len(y)], y, weight, params["C"], params["max_iter"])
            scores = learners.predict(model | {"fill": fill}, x)
        elif self.name == "random_forest":
            model, scores = learners.fit_forest(
                x, y, weight, params["n_estimators"], params["max_depth"], params["min_samples_split"],
                params["min_samples_leaf"], params["max_features"], balanced, seed)
        else:
            depth = params["max_depth"]
            if "num_leaves" in params:
                depth = min(depth or 64, math.ceil(math.log2(params["num_leaves"])))
            model, scores = learners.fit_boosted(
                x, y, weight, params["n_estimators"], params["learning_rate"], depth,
                params.get("min_child_samples", 1), params.get("subsample", 1.0), params["colsample_bytree"], seed)
        return model | {"fill": fill}, scores


# Search spaces: setting name -> candidate values.
LOGISTIC_REGRESSION = Family("logistic_regression", {
    "C": [0.01, 0.1, 1.0, 10.0],
    "class_weight": [None, "balanced"],
    "max_iter": [1500],
}, draws=8)

RANDOM_FOREST = Family("random_forest", {
    "n_estimators": [300, 500, 700],
    "max_depth": [None, 8, 12, 16],
    "min_samples_split": [2, 5, 10],
    "min_samples_leaf": [1, 2, 5, 10],
    "max_features": ["sqrt", "0.5"],
    "class_weight": [None, "balanced"],
}, draws=8)

BOOSTED_SHALLOW = Family("xgboost", {
    "n_estimators": [300, 500, 700],
    "learning_rate": [0.03, 0.05, 0.1],
    "max_depth": [3, 4, 5],
    "subsample": [0.8, 0.9, 1.0],
    "colsample_bytree": [0.8, 0.9, 1.0],
    "scale_pos_weight": [1, 3, 6, 9],
}, draws=10)

BOOSTED_DEEP = Family("lightgbm", {
    "n_estimators": [250, 400, 600, 800],
    "learning_rate": [0.02, 0.03, 0.05, 0.08],
    "num_leaves": [15, 31, 63],
    "max_depth": [None, 5, 8],
    "min_child_samples": [20, 40, 80],
    "colsample_bytree": [0.8, 0.9, 1.0],
}, draws=10)

FAMILIES = {f.name: f for f in (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_SHALLOW, BOOSTED_DEEP)}


def params_json(params: dict[str, Any]) -> str:
    return json.dumps(params, sort_keys=True)
