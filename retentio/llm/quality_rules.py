"""Quality rules whose cutoffs are set so that few good documents of any stratum are lost.

Every rule rejects documents with a measure above a cutoff. One series of steps, fixed
beforehand, tightens the rules together from lenient to strict. A labelled holdout shows
how many good documents all rules reject together at each step, and the exact binomial tail
tells whether that can be chance. The steps before the first unproven one are used. A step
is only tested if all before it are proven, so each test may use a stratum's full risk and
error, and the guarantee still holds for all rules together. Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.expressions import SPACE, count_to, named, window_hashes, words
from retentio.llm.tables import written

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 8

#: Each rule's measure, and the cutoffs it may take, from strict to lenient.
CUTOFFS = {
    "symbol_share": (0.02, 0.04, 0.06, 0.1, 0.15, 0.25),
    "repeat_line_share": (0.1, 0.2, 0.3, 0.45, 0.6),
    "repeat_word_share": (0.05, 0.1, 0.15, 0.2, 0.25),
    "long_word_share": (12.0, 15.0, 20.0, 30.0),
    "upper_share": (0.2, 0.35, 0.5, 0.7),
    "few_kinds_share": (0.5, 0.65, 0.8, 0.9),
}
#: Rules and cutoffs in the order in which they are added: each rule's most lenient cutoffs first.
STEPS = [(rule, float(cutoff)) for _, rule, cutoff in sorted(
    ((k / len(cutoffs), rule, c) for rule, cutoffs in CUTOFFS.items() for k, c in enumerate(cutoffs[::-1], 1)),
    key=lambda step: step[0])]


def _repeated_words(items: Column) -> Column:
    """Words that lie in a run of ``REPEAT_WIDTH`` words found more than once in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = named(placed, lambda p: F.filter(p, lambda x, k: (
            (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])).eqNullSafe(True)))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        return named(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(REPEAT_WIDTH), F.coalesce(
                F.get(p, k + 1) - x, F.lit(REPEAT_WIDTH)))), F.lit(0), lambda a, b: a + b))

    return named(window_hashes(items, REPEAT_WIDTH), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the base counts and, as ``measures``, the rules' measures of each whole text.

    Null and empty texts have no words and 0 everywhere. Only columns named here are
    replaced if ``docs`` has them already.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            named(full_lines, lambda x: F.struct(
                F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).alias("kinds"))

    upper = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def shares(c: Column) -> Column:
        size = F.greatest(c["n_words"], F.lit(1))
        chars = F.greatest(c["word_chars"], F.lit(1))
        # Long texts repeat more of their words, so kinds are held against the square root.
        return F.struct(
            (c["n_symbols"] / chars).alias("symbol_share"),
            (c["lines"]["again"] / F.greatest(c["lines"]["all"], F.lit(1))).alias("repeat_line_share"),
            (c["n_repeat_words"] / size).alias("repeat_word_share"),
            (c["word_chars"] / size).alias("long_word_share"),
            (upper / chars).alias("upper_share"),
            F.greatest(F.lit(0.0), 1 - c["kinds"] / F.sqrt(size) / 2).alias("few_kinds_share"))

    counted = docs.withColumn("counts", F.explode(F.array(named(words(text), counts))))
    return counted.withColumns({
        "n_words": F.col("counts.n_words"), "word_chars": F.col("counts.word_chars"),
        "n_symbols": F.col("counts.n_symbols"), "n_dup_lines": F.col("counts.lines.again").cast("long"),
        "n_repeat_words": F.col("counts.n_repeat_words"), "measures": shares(F.col("counts")),
    }).drop("counts")


def most_rejections(n: Column, risk: float, level: float) -> Column:
    """The most rejections among ``n`` good documents that still prove a risk below ``risk``.

    Adds up the exact binomial chances of 0, 1, ... rejections at that risk while they stay
    within ``level``; -1 if even none proves it. Terms are kept as logarithms, and their
    number is bounded by the expected count, which the answer can't exceed.
    """
    step = F.lit(risk / (1 - risk))

    def state(log: Column, total: Column, most: Column) -> Column:
        return F.named_struct(F.lit("log"), log, F.lit("sum"), total, F.lit("most"), most)

    def add(s: Column, i: Column) -> Column:
        log = F.when(i == 0, s["log"]).otherwise(s["log"] + F.log((n - i + 1) / F.greatest(i, F.lit(1)) * step))
        total = s["sum"] + F.exp(log)
        return state(log, total, F.when(total <= level, i).otherwise(s["most"]))

    start = state(n * F.log1p(F.lit(-risk)), F.lit(0.0), F.lit(-1))
    return F.aggregate(count_to((F.ceil(n * risk) + 1).cast("int")), start, add, lambda s: s["most"])


def first_step() -> Column:
    """Number of the first of ``STEPS`` that rejects a document by its ``measures``; null if none does."""
    return F.coalesce(*(F.when(F.col(f"measures.{rule}") > cutoff, F.lit(k)) for k, (rule, cutoff) in enumerate(STEPS)))


def proven_steps(labelled: DataFrame, stratum: str, risk: float, error: float) -> DataFrame:
    """Rows ``(stratum, proven)``: how many of ``STEPS`` are proven, from the first one on.

    ``labelled`` holds the ``step`` of good documents only, see ``first_step``. The error is
    shared among the strata. Losses only grow from step to step, so the steps within the
    bound are those before the first failure.
    """
    strata = labelled.select(stratum).distinct().count()
    lost = [F.count(F.when(F.col("step") <= k, 1)) for k in range(len(STEPS))]
    counts = labelled.groupBy(stratum).agg(F.count("*").alias("n"), F.array(*lost).alias("lost"))
    most = most_rejections(F.col("n"), risk, error / max(1, strata))
    return counts.withColumn("most", most).select(
        stratum, F.size(F.filter("lost", lambda x: x <= F.col("most"))).alias("proven"))


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
           text_col: str = "text", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per document: its id, base counts, ``base_failed``, ``kept`` and ``reason``.

    A document fails the base if it has fewer than 20 words, or more than 30 % of them in
    repeated runs. Of the good documents of any stratum that pass the base (``labels``:
    ``id_col``, ``quality`` 1), the rules reject at most the share ``risk``, with an error
    of at most ``error`` for all strata together. A stratum with too few labels to prove a
    step (about 220 are needed with four strata), or a null one without any, rejects nothing
    beyond the base. ``reason`` is the rule whose step rejects the document first. Null and empty
    texts fail the base.
    """
    found = measured(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                                 F.col(text_col).alias("text")))
    found = written(found.select(
        "id", F.coalesce("stratum", F.lit("")).alias("stratum"), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", first_step().alias("step"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed")))
    good = labels.where("quality = 1").select(F.col(id_col).alias("id")).distinct()
    proven = proven_steps(found.where("not base_failed").join(good, "id", "left_semi"), "stratum", risk, error)
    rule = F.get(F.array(*(F.lit(rule) for rule, _ in STEPS)), F.col("step"))
    reason = F.when(F.col("base_failed"), F.lit("base")).when(F.col("step") < F.col("proven"), rule)
    return found.join(F.broadcast(proven), "stratum", "left").withColumn("reason", reason).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.col("reason").isNull().alias("kept"), "reason")
