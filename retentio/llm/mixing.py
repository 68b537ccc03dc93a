"""Mixes documents so that domains reach target shares of all tokens.

A classifier trained on a labelled table gives each document its chances of belonging to
each domain. Every document then gets a rate, found by projected gradient steps on the
squared distance between the expected tokens of each domain and their targets. A step needs
one sum per domain from Spark, so nothing else ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.features import found_features, statistics, telling_features
from retentio.llm.tables import bounded_sample, unit_hash, written
from retentio.llm.textbytes import Texts, in_blocks

#: Shares of tokens by domain of the labelled documents; the largest is taken whole.
TARGETS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}


def domain() -> Column:
    """The domain of a row of labels; null without labels."""
    return (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
            .when(F.col("quality") == 1, "clean"))


@dataclass
class DomainModel:
    names: list[str]
    words: list[tuple[np.ndarray, np.ndarray]]  #: telling words of each domain but the first
    middle: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None

    def features(self, texts: Texts) -> np.ndarray:
        n, columns = len(texts.first) - 1, [statistics(texts)]
        for known, odds in self.words:
            which, owner = found_features(texts, known)
            columns.append(np.log1p(np.bincount(owner, weights=odds[which], minlength=n))[:, None])
        return np.hstack(columns)

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        z = np.hstack([np.clip((x - self.middle) / self.spread, -8, 8), np.ones((len(x), 1))]) @ self.weights
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def fit(self, x: np.ndarray, which: np.ndarray, steps: int = 500) -> None:
        """Softmax regression by gradient steps with momentum, on every domain's own share."""
        self.middle, self.spread = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
        self.weights = np.zeros((x.shape[1] + 1, len(self.names)))
        z = np.hstack([np.clip((x - self.middle) / self.spread, -8, 8), np.ones((len(x), 1))])
        speed, truth = np.zeros_like(self.weights), np.eye(len(self.names))[which]
        for _ in range(steps):
            slope = z.T @ (self.posteriors(x) - truth) / len(x) + 1e-5 * self.weights
            speed = 0.9 * speed - 0.3 * slope
            self.weights = self.weights + speed


def train(docs: DataFrame, labelled: DataFrame, names: list[str], id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = 3_000) -> DomainModel:
    """Fits domains on about ``sample_rows`` documents of each; ``labelled`` is ``(id_col, domain)``."""
    chosen = bounded_sample(labelled.select(F.col(id_col).alias("id"), "domain").where(F.col("domain").isin(names)),
                            "id", "domain", sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    model = DomainModel(names, [telling_features(rows.select("text", (F.col("domain") == n).alias("marked")))
                                for n in names[1:]])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column(0), lower=False):
                x = model.features(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1).slice(row, len(x))], names=["x", "domain"])

    sample = rows.select("text", "domain").mapInArrow(describe, "x binary, domain string").toPandas()
    if len(sample):
        model.fit(np.stack([np.frombuffer(x) for x in sample["x"]]), sample["domain"].map(names.index).to_numpy())
    return model


def fit_rates(members: DataFrame, targets: dict[str, float], steps: int = 40, close: float = 1e-3) -> np.ndarray:
    """Prices of the domains: a document's rate is 1 less its chances times the prices, in [0, 1].

    ``members`` has ``tokens`` and the chances ``p``. The domain with the largest share is
    wanted whole, the others in proportion to it, or whole if there is less. Each step moves
    every rate against the gradient and projects it back; the sums show how far it still is.
    """
    names, share = list(targets), np.array(list(targets.values()))
    prices = np.zeros(len(names))

    def totals(rate: Column) -> np.ndarray:
        sums = members.agg(*(F.sum(F.col("tokens") * F.col("p")[k] * rate) for k in range(len(names)))).first()
        return np.array([s or 0.0 for s in sums])

    there = totals(F.lit(1.0))
    whole = int(share.argmax())
    wanted = np.minimum(there, there[whole] * share / share[whole])
    for _ in range(steps):
        miss = totals(rate_of(prices)) - wanted
        if np.abs(miss).sum() <= close * max(1.0, wanted.sum()):
            break
        prices += miss / np.maximum(there, 1.0)
    return prices


def rate_of(prices: np.ndarray) -> Column:
    cost = sum((F.col("p")[k] * float(price) for k, price in enumerate(prices)), F.lit(0.0))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - cost))


def mixed_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, tokens, domain, posteriors, rate, kept)``, one for each document.

    ``tokens`` are words between white space. ``kept`` draws each document with its rate, by
    a hash of its id, so that a rerun keeps the same ones. Null and empty texts have no
    tokens to mix and are kept. Without labels for a domain no document belongs to it; without
    any, all documents have rate 1.
    """
    targets = dict(sorted((targets or TARGETS).items(), key=lambda t: -t[1]))
    labelled = labels.select(id_col, domain().alias("domain")).where("domain is not null")
    present = {r["domain"] for r in labelled.select("domain").distinct().collect()}
    names = [n for n in targets if n in present] or list(targets)[:1]
    model = train(docs, labelled, names, id_col, text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column(1)):
                n = len(texts.first) - 1
                p = model.posteriors(model.features(texts)) if model.weights is not None else np.eye(len(names))[np.zeros(n, int)]
                ends = np.arange(n + 1, dtype=np.int32) * len(names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(np.diff(texts.first).astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(p.ravel()))], names=["id", "tokens", "p"])

    kind = docs.schema[id_col].dataType.simpleString()
    members = written(docs.select(id_col, text_col).mapInArrow(describe, f"id {kind}, tokens long, p array<double>"))
    rate = rate_of(fit_rates(members, {n: targets[n] for n in names}))
    best = F.array(*map(F.lit, names))[F.array_position("p", F.array_max("p")).cast("int") - 1]
    return members.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(F.lit(1.0))).select(
        F.col("id").alias(id_col), "tokens", best.alias("domain"),
        F.map_from_arrays(F.array(*map(F.lit, names)), F.col("p")).alias("posteriors"), "rate",
        (unit_hash(F.lit("mix"), F.coalesce(F.col("id").cast("string"), F.lit(""))) < F.col("rate")).alias("kept"))
