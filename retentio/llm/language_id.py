"""Language identification with interpolated Kneser-Ney character models.

Each language has a three-character model, kept as sorted arrays of packed characters
with their logarithms. A text gets the language with the lowest cross-entropy per
character; texts far above what their language's own texts need are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.tables import bounded_sample

_BITS = np.uint64(21)
_ONE = np.uint64((1 << 21) - 1)
_TWO = np.uint64((1 << 42) - 1)
_LETTER = np.array([chr(c).isalpha() for c in range(0x30000)])
BLOCK = 1 << 20  #: characters scored at a time
DISCOUNT = 0.75
LEAST_LIMIT = 10.0  #: half a bit for long texts; keeps a small calibration sample from rejecting good texts


def packed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter with the two characters before it, and each text's number of them.

    Case is dropped, and whatever stands between words counts as one space.
    """
    joined = np.frombuffer("".join("  " + t.lower() + " " for t in texts).encode("utf-32-le"), dtype=np.uint32)
    sizes = np.array([len(t.lower()) + 3 for t in texts])
    letter = _LETTER[np.minimum(joined, len(_LETTER) - 1)]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    first = np.cumsum(sizes) - sizes
    keep[first] = keep[first + 1] = True
    owner = np.repeat(np.arange(len(texts)), sizes)[keep]
    chars = np.where(letter, joined, 32)[keep].astype(np.uint64)
    codes = np.zeros(len(chars), dtype=np.uint64)
    codes[2:] = (chars[:-2] << (_BITS + _BITS)) | (chars[1:-1] << _BITS) | chars[2:]
    scored = np.ones(len(chars), dtype=bool)
    starts = np.searchsorted(owner, np.arange(len(texts)))
    scored[starts] = scored[starts + 1] = False
    return codes[scored], np.bincount(owner[scored], minlength=len(texts))


def _look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


@dataclass
class CharacterModel:
    """Discounted chances and the weight left to the shorter context, by packed characters."""

    three: tuple[np.ndarray, np.ndarray]
    two: tuple[np.ndarray, np.ndarray]
    one: tuple[np.ndarray, np.ndarray]
    left_two: tuple[np.ndarray, np.ndarray]
    left_one: tuple[np.ndarray, np.ndarray]
    unseen: float

    @staticmethod
    def fit(codes: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """From the counts of three characters; shorter ones count the contexts they follow."""
        def level(keys: np.ndarray, n: np.ndarray) -> tuple:
            context, which = np.unique(keys >> _BITS, return_inverse=True)
            total = np.bincount(which, weights=n)
            left = DISCOUNT * np.bincount(which) / total
            return (keys, (n - DISCOUNT) / total[which]), (context, left)

        order = np.argsort(codes)
        three, left_two = level(codes[order], counts[order].astype(float))
        pairs, follows = np.unique(three[0] & _TWO, return_counts=True)
        two, left_one = level(pairs, follows.astype(float))
        singles, follows = np.unique(pairs & _ONE, return_counts=True)
        unseen = DISCOUNT * len(singles) / follows.sum() / 2000  # a letter the language never showed
        return CharacterModel(three, two, (singles, (follows - DISCOUNT) / follows.sum()), left_two, left_one, unseen)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Bits that each character costs after its context."""
        one = _look(*self.one, codes & _ONE, 0.0) + self.unseen
        two = _look(*self.two, codes & _TWO, 0.0) + _look(*self.left_one, (codes & _TWO) >> _BITS, 1.0) * one
        three = _look(*self.three, codes, 0.0) + _look(*self.left_two, codes >> _BITS, 1.0) * two
        return -np.log2(three)


@dataclass
class LanguageModel:
    models: dict[str, CharacterModel]
    usual: dict[str, float]  #: mean bits per character of the language's own texts
    limit: dict[str, float]  #: largest excess over it, in units of ``_excess``

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and the number of characters."""
        bits, sizes, start = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), dtype=np.int64), 0
        while start < len(texts):
            end, chars = start + 1, len(texts[start])
            while end < len(texts) and chars + len(texts[end]) <= BLOCK:
                chars, end = chars + len(texts[end]), end + 1
            codes, n = packed(texts[start:end])
            which, kinds = pd.factorize(codes)
            owner = np.repeat(np.arange(end - start), n)
            for k, model in enumerate(self.models.values()):
                cost = model.bits(kinds)[which] if len(kinds) else np.zeros(0)
                bits[start:end, k] = np.bincount(owner, weights=cost, minlength=end - start) / np.maximum(n, 1)
            sizes[start:end] = n
            start = end
        return bits, sizes


def _excess(bits: np.ndarray, usual: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits above the usual, in units that allow short texts more."""
    return (bits - usual) / (0.05 + 1 / np.sqrt(np.maximum(sizes, 1)))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_rows: int = 1_000) -> LanguageModel:
    """Fits a model for each language in ``lang_col`` on about ``sample_rows`` whole texts of it.

    Three quarters of the sample give the counts, the rest calibrates rejection: the limit
    lies a quarter above the excess that 999 of 1000 known texts stay under.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    sample = bounded_sample(known, "id", "lang", sample_rows).withColumn(
        "calibrates", F.pmod(F.xxhash64(F.lit("calibrate"), "id"), F.lit(4)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                codes, n = np.unique(packed(rows["text"].to_list())[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "n": n})

    counts = (sample.where("not calibrates").select("lang", "text").mapInPandas(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    models = {str(lang): CharacterModel.fit(rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy())
              for lang, rows in counts.groupby("lang") if len(rows)}
    model = LanguageModel(models, {}, {})

    def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits, sizes = model.entropies(batch["text"].to_list())
            own = batch["lang"].map({k: i for i, k in enumerate(models)})
            good = (own.notna() & (sizes > 0)).to_numpy()
            at = own[good].astype(int).to_numpy()
            yield pd.DataFrame({"lang": batch["lang"][good], "bits": bits[good, at], "size": sizes[good]})

    costs = sample.where("calibrates").select("lang", "text").mapInPandas(cost, "lang string, bits double, size long").toPandas()
    for lang in models:
        own = costs[costs["lang"] == lang]
        usual = float(own["bits"].median()) if len(own) else np.inf
        over = _excess(own["bits"].to_numpy(), usual, own["size"].to_numpy()) if len(own) else np.array([0.0])
        model.usual[lang], model.limit[lang] = usual, 1.25 * max(LEAST_LIMIT, float(np.quantile(over, 0.999)))
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, lang_pred, score, rejected)`` for each whole text.

    ``score`` is the chance of the language against the others. Texts that are null, empty
    or without a letter are ``und`` with score 0 and rejected. If two languages cost the
    same, the first by name is taken. Without any trained language all texts are ``und``.
    """
    names = np.array([*model.models, "und"], dtype=object)
    usual, limit = (np.array([part[k] for k in model.models]) for part in (model.usual, model.limit))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits, sizes = model.entropies(batch["text"].fillna("").to_list())
            if not len(usual):
                yield pd.DataFrame({"id": batch["id"], "lang_pred": "und", "score": 0.0, "rejected": True})
                continue
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(bits)), best]
            chance = 1 / np.exp2(-np.minimum((bits - least[:, None]) * sizes[:, None], 60)).sum(axis=1)
            empty = sizes == 0
            yield pd.DataFrame({
                "id": batch["id"], "lang_pred": names[np.where(empty, len(names) - 1, best)],
                "score": np.where(empty, 0.0, chance),
                "rejected": empty | (_excess(least, usual[best], sizes) > limit[best])})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)
