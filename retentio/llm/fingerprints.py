"""Winnowed fingerprints of whole texts, and how alike two fingerprints are.

Every run of ``GRAM`` words is hashed, and each window of ``WINDOW`` neighbouring hashes
gives its smallest, the rightmost of equal ones, with its place. Two texts that share
``GRAM + WINDOW - 1`` words in a row therefore share a fingerprint there. Everything is
DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.expressions import count_to, named, words
from retentio.session import default_buckets

GRAM, WINDOW = 5, 8
PLACE_BITS = 24  #: low bits that hold the place, counted down so that the rightmost of equal hashes is smallest


def winnowed(text: Column) -> Column:
    """The chosen hashes with their places, packed into longs, in order of place.

    A text with fewer than ``GRAM`` words has one hash of all of them; one without words,
    or null, has none.
    """
    last = (1 << PLACE_BITS) - 1

    def grams(w: Column) -> Column:
        hashed = F.transform(w, lambda x: F.xxhash64(x))
        return named(hashed, lambda h: F.transform(
            count_to(F.when(F.size(h) > 0, F.greatest(F.size(h) - GRAM + 1, F.lit(1))).otherwise(0)),
            lambda i: F.shiftleft(F.xxhash64(F.slice(h, i + 1, GRAM)), PLACE_BITS) + (F.lit(last) - F.pmod(i, F.lit(last)))))

    def least(g: Column) -> Column:
        windows = F.when(F.size(g) > 0, F.greatest(F.size(g) - WINDOW + 1, F.lit(1))).otherwise(0)
        return F.array_distinct(F.transform(count_to(windows), lambda i: F.array_min(F.slice(g, i + 1, WINDOW))))

    return named(named(words(text), grams), least)


def likeness(a: Column, b: Column) -> Column:
    """Common share of the hashes of two fingerprints, wherever they stand; 1 if both are empty."""
    def hashes(f: Column) -> Column:
        return F.array_distinct(F.transform(f, lambda x: F.shiftright(x, PLACE_BITS)))

    def share(x: Column) -> Column:
        common = F.size(F.array_intersect(x["a"], x["b"]))
        union = F.size(x["a"]) + F.size(x["b"]) - common
        return F.when(union > 0, common / union).otherwise(F.lit(1.0))

    return named(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share)


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal hashes and places, one after the other; equal for equal fingerprints only."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), " ")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds each row's successor by descending ``key`` as ``next_<column>``; the first follows the last.

    Rows are dealt out once, by ranges of the key. The highest row of each range is added
    to the range above as a guest, so that every successor is found inside its range.
    """
    buckets = default_buckets(rows.sparkSession)
    edges = sorted(set(rows.approxQuantile(key, [k / buckets for k in range(1, buckets)], 0.2 / buckets)))
    bucket = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col(key))) if edges else F.lit(0)
    heads = {r["bucket"]: r["head"] for r in rows.select(bucket.alias("bucket"), key).groupBy("bucket").agg(
        F.max(key).alias("head")).collect()}  # one row for each range
    present = sorted(k for k in heads)
    above = {heads[b]: present[(i + 1) % len(present)] for i, b in enumerate(present)}
    target = F.element_at(F.array(*map(F.lit, above.values())),
                          F.array_position(F.array(*map(F.lit, above)), F.col(key)).cast("int"))
    guests = rows.where(F.col(key).isin(list(above))).withColumns({"bucket": target, "guest": F.lit(1)})
    both = rows.withColumns({"bucket": bucket, "guest": F.lit(0)}).unionByName(guests)
    order = Window.partitionBy("bucket").orderBy("guest", F.col(key).desc())
    return both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("guest = 0").drop("bucket", "guest")


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell a half rewritten text from an unrelated one.

    The edited text of a document keeps its first half; the last ``floor(n / 2)``
    characters give way to as many from the start of the next document, by descending id.
    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness to
    the edited text's and to the next document's. Null and empty texts are empty: their
    fingerprints are empty text. Rows with a null id have no successor and are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    if rows.isEmpty():
        above = rows.withColumn("own", F.lit(None).cast("array<bigint>")).withColumns(
            {"next_text": F.col("text"), "next_own": F.col("own")})
    else:
        above = with_next(rows.withColumn("own", winnowed(F.col("text"))), "id", ["text", "own"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = above.withColumn("edited", F.concat(
        F.left("text", F.char_length("text") - half), F.left("next_text", half)))
    prints = edited.withColumn("edited_own", F.explode(F.array(winnowed(F.col("edited")))))
    return prints.select(
        F.col("id").alias(id_col), F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))
