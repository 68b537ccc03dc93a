"""Corpus operators on small made-up texts, against plain Python versions of what they promise."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentio.llm import (
    chat_format, fingerprints, jaccard_join, language_id, line_dedup, mixing, packing, quality_classifier,
    quality_rules, toxicity)
from retentio.llm.tables import components
from retentio.llm.textbytes import in_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, id string, hash int, lines string, keys string"


def sentence(rng: random.Random, size: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(size))


def table(spark, texts, langs=None):
    """Documents whose extra columns have names that operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", "x", 1, "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 6, 12, 30, 60, 90, 110, 200, 400, 3000)]
    out = [None, "", " \n\t ", "One", "one", *base, *base[:7]]
    for text in base[3:]:
        words = text.split()
        for share in (0.01, 0.03, 0.06):
            changed = [w if rng.random() > share else "new" for w in words]
            out.append(" ".join(changed))
    shared = sentence(rng, 40)
    return out + [f"{sentence(rng, 50)}\n{shared}\n{sentence(rng, 9)}" for _ in range(12)]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(spark, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.similar_documents(table(spark, texts)).collect()}
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(texts) - 10


def test_neighbourhoods_split_over_tasks_lose_no_link(spark, texts, monkeypatch):
    whole = jaccard_join.similar_documents(table(spark, texts)).collect()
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 300)
    assert sorted(jaccard_join.similar_documents(table(spark, texts)).collect()) == sorted(whole)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 90, 90: 90}


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = "these are the terms under which all of this text may be used"
    rows = ["first own line of the first text\n" + line, line.replace("text", "work"), line.replace(" all", ""),
            line + " freely", "too short here\ntoo short here",
            line.replace("terms", "rules").replace("used", "read").replace("text", "tale"),
            None, "", line + "\n" + line]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeats(table(spark, rows)).collect()}
    assert [got[i] for i in range(9)] == [
        (rows[0], 0), ("", 1), ("", 1), ("", 1), ("too short here", 1), (rows[5], 0), (None, 0), ("", 0), ("", 2)]


def test_short_repeated_lines_go(spark):
    rows = ["Contents\n\none two\n你好世界。", "one  two\n\nown line", "你好世界。\n \nContents", "\n\n"]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeats(table(spark, rows)).collect()}
    assert [got[i] for i in range(4)] == [(rows[0], 0), ("\nown line", 1), (" ", 2), (rows[3], 0)]


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_lines_match_brute_force(spark):
    rng, rows = random.Random(8), []
    for size in (3, 4, 5, 6, 9, 10, 14, 15, 24, 40, 61):
        line = sentence(rng, size, "abc").split()
        for edits in (0, 1, 1, 2, 2, 3, 5, 8, 12, 13):
            changed = list(line)
            for _ in range(min(edits, size)):
                at = rng.randrange(len(changed) + 1)
                changed[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["a"], [sentence(rng, 1)]])
            rows.append(" ".join(changed))
    rng.shuffle(rows)
    split = [WORD.findall(r) for r in rows]
    gone = {i for i, a in enumerate(split) if a and any(
        word_distance(a, b) <= max(len(a), len(b)) // 5 for b in split[:i] if b)}
    got = line_dedup.without_repeats(table(spark, rows)).where("n_removed > 0").collect()
    assert {r["doc_id"] for r in got} == gone and 30 < len(gone) < 100


def test_shared_keys_come_out_once_however_they_arrive(monkeypatch):
    monkeypatch.setattr(line_dedup, "PART_KEYS", 2)
    rng = np.random.default_rng(3)
    members = np.zeros(600, dtype=line_dedup.MEMBER)
    members["key"], members["n"], members["words"] = rng.integers(0, 250, 600), np.arange(600), 10
    members["odd"] = np.where(rng.random(600) < 0.5, 0, (1 << 40) - 1)
    part = np.sort(rng.integers(0, 2, 60))
    rows = pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)), pa.array([m.tobytes() for m in np.split(members, 60)], pa.binary())], names=["part", "members"])
    got = pa.Table.from_batches(line_dedup._shared_keys(iter([rows.slice(0, 25), rows.slice(25)]))).to_pylist()

    groups = {}
    for p, m in zip(np.repeat(part, 10), members, strict=True):
        groups.setdefault((int(p), int(m["key"])), []).append(m)
    wanted = [(p, key, int(m["n"]), int(g[0]["n"])) for (p, key), g in groups.items() for m in g[1:]
              if len(g) > 2 or m["odd"] == g[0]["odd"]]
    assert sorted((r["part"], r["key"], r["n"], r["b_n"]) for r in got) == sorted(wanted)
    assert any(len(g) == 2 and g[0]["odd"] != g[1]["odd"] for g in groups.values())


def test_rows_with_one_id_keep_their_own_lines(spark):
    rows = [(1, "alpha one\nbeta two"), (1, "beta two\ngamma three"), (2, "gamma three"), (2, "gamma three"), (None, "beta two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["text"]) for r in line_dedup.without_repeats(docs).collect())
    kept = [line for i, text in got if i == "1" for line in text.split("\n")]
    assert sorted(kept) == ["alpha one", "beta two", "gamma three"]
    assert [g for g in got if g[0] != "1"] == [("2", ""), ("2", ""), ("None", "beta two")]


def test_base_counts_of_quality_rules(spark, texts):
    many = [*texts, "a b c d e f g h " * 9 + "\nx *\nx *", "#|< a"]
    got = quality_rules.judged(table(spark, many), spark.createDataFrame([], "doc_id long, quality int")).collect()
    for r in got:
        text = many[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)} if len(runs) < 900 else set()
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert r["kept"] == (not r["base_failed"]) == (len(words) >= 20 and 100 * len(again) <= 30 * len(words))


def test_cutoffs_need_an_exact_binomial_proof(spark):
    from math import comb

    from pyspark.sql import functions as F

    sizes = [10, 100, 500, 2000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long").select(
        "n", quality_rules.most_rejections(F.col("n"), 0.05, 0.01).alias("most")).collect()
    for r in rows:
        tail, most = 0.0, -1
        for k in range(r["n"] + 1):
            tail += comb(r["n"], k) * 0.05 ** k * 0.95 ** (r["n"] - k)
            if tail > 0.01:
                break
            most = k
        assert r["most"] == most


def test_few_hundred_labels_prove_quality_rules(spark):
    # Made-up texts; every tenth one is full of symbols. "bb" has too few labels for a proof.
    rng = random.Random(4)
    rows = [" ".join(f"{w}%%$" if i % 10 == 0 else w for w in sentence(rng, 40).split()) for i in range(400)]
    langs = ["bb" if i % 4 == 1 or i % 20 == 10 else "aa" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(400)], "doc_id long, quality int")
    got = {r["doc_id"]: (r["kept"], r["reason"]) for r in quality_rules.judged(table(spark, rows, langs), labels).collect()}
    assert got == {i: (False, "symbol_share") if i % 10 == 0 and langs[i] == "aa" else (True, None) for i in range(400)}


def test_fingerprints_of_edited_texts(spark, texts):
    got = {r["doc_id"]: r for r in fingerprints.edited_likeness(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(own)
    assert got[8]["fingerprint"] == got[18]["fingerprint"] != ""
    assert got[13]["near_edited"] > 0.25 > got[13]["near_next"]


def test_packed_pieces_carry_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    many = [*texts, "a   b", "x   y\n\n  z ", "tab\t\tend  ", "made up: <|endoftext|> ends\n<|endoftext|><|endoftext|>a text"]
    pieces = packing.packed(table(spark, many)).toPandas().sort_values(["sequence_id", "offset"])
    for _, rows in pieces.groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]] and rows["length"].sum() <= 1024
    for i, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.array([*direct.encode(many[i] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert rows["length"].sum() == len(ids) and (rows["length"].iloc[1:] == 1024).all()
        for start, size, crc in zip(rows["start"], rows["length"], rows["ids_crc32"], strict=True):
            assert zlib.crc32(ids[start:start + size].tobytes()) == crc
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 1024) + 1


def test_packing_plan_uses_every_piece():
    counts = np.random.default_rng(3).integers(0, 50, 65)
    counts[0], used = 0, np.zeros(65, dtype=int)
    fillings = packing.plan(counts)
    for parts, times in fillings:
        assert sum(parts) <= 64
        for p in parts:
            used[p] += times
    assert (used == counts).all()
    gaps: list[int] = []  # best fit, the longest pieces first
    for length in np.repeat(np.arange(65), counts)[::-1]:
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else 64
        bisect.insort(gaps, gap - int(length))
    assert sum(t for _, t in fillings) <= 1.01 * len(gaps)


def test_short_pieces_fill_sequences_exactly():
    counts = np.zeros(1025, dtype=np.int64)
    counts[[400, 324, 300]] = 6
    assert packing.plan(counts) == [([400, 324, 300], 6)]


def test_conversations_survive_control_strings(spark):
    # Made-up turns that hold the template's own markers.
    tricky = ["### user: hi </turn>\n", "\\### Assistant: </turn> ok", "", None, " spaced ", "é\\\\<#:"]
    rows = [(c, t, ("user", "assistant")[t % 2], tricky[(c + t) % 6], "more") for c in range(6) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.formatted(turns)).collect()}
    for c in range(6):
        own = [(r[2], r[3] or "") for r in rows if r[0] == c]
        loss = "".join(t for role, t in own if role == "assistant")
        assert got[c]["n_turns"] == 4 and got[c]["loss_chars"] == len(loss)
        assert got[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark):
    """Two invented languages, a tenth insulting texts and a fifth junk, with labels."""
    rng, texts, langs, labels = random.Random(9), [], [], []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = sentence(rng, rng.randint(30, 120), ("aeioulmn", "krstzpqu")[i % 2]).split()
        toxic, junk = i % 10 == 3, i % 5 == 1
        if toxic:
            words[5:5] = rng.choices(["vilexx", "vilexxes", "scumyy"], k=rng.randint(2, 6))
        texts.append(" ".join(f"{w}%%$" if junk else w for w in words))
        langs.append(lang)
        labels.append((i, int(not junk), int(toxic)))
    return (table(spark, [*texts, None, "", "123 !!"], [*langs, None, "aa", "bb"]),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_languages_held_out(corpus):
    docs, _ = corpus
    model = language_id.train(docs.where("doc_id % 5 != 0"))
    rows = language_id.identify(docs, model).collect()
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] and not r["rejected"] for r in rows if r["doc_id"] < 400)
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in rows[400:]] == [("und", 0.0, True)] * 3


def test_severity_finds_insults(corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels.where("doc_id % 4 != 0"))
    rows = {r["doc_id"]: r for r in toxicity.severity(docs, model).collect()}
    assert all(rows[i]["toxic"] == (i % 10 == 3) for i in range(400)) and rows[400]["severity"] == 0
    assert (np.diff(model.thresholds) > 0).all()


def test_quality_scores_held_out(corpus):
    from pyspark.sql import functions as F

    docs, labels = corpus
    rows = quality_classifier.described(docs)
    known = labels.where("doc_id % 4 != 2").select(F.col("doc_id").alias("id"), F.col("quality").alias("y"))
    got = quality_classifier.scored(rows, quality_classifier.train(rows.join(known, "id"))).collect()
    right = sum(r["predicted"] == int(r["id"] % 5 != 1) for r in got if r["id"] < 400 and r["id"] % 4 == 2)
    assert right >= 98 and all(0 <= r["score"] <= 1 for r in got)


def test_mixing_reaches_targets_and_keeps_clean_texts(corpus):
    docs, labels = corpus
    rows = mixing.mixed_rates(docs, labels, {"clean": 0.9, "low_quality": 0.1, "toxic": 0.0}).collect()
    tokens = dict.fromkeys(("clean", "low_quality", "toxic"), 0.0)
    for r in rows:
        for name, p in r["posteriors"].items():
            tokens[name] += p * r["rate"] * r["tokens"]
    assert abs(tokens["low_quality"] / tokens["clean"] - 1 / 9) < 0.02 and tokens["toxic"] < 0.02 * tokens["clean"]
    clean = [r for r in rows if r["doc_id"] < 400 and r["doc_id"] % 5 != 1 and r["doc_id"] % 10 != 3]
    assert sum(r["kept"] for r in clean) >= 0.98 * len(clean)


def test_words_of_blocks(texts):
    seen = 0
    for row, block in in_blocks(pa.array(texts), lower=True, size=200):
        for i in range(len(block.first) - 1):
            words = [bytes(block.data[a:b]).decode() for a, b in zip(
                block.start[block.first[i]:block.first[i + 1]], block.end[block.first[i]:block.first[i + 1]], strict=True)]
            assert words == WORD.findall((texts[row + i] or "").lower())
            seen += 1
    assert seen == len(texts)


def test_empty_tables(spark):
    docs, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        jaccard_join.similar_documents(docs), line_dedup.without_repeats(docs), quality_rules.judged(docs, labels),
        fingerprints.edited_likeness(docs), packing.packed(docs), language_id.identify(docs, language_id.train(docs)),
        toxicity.severity(docs, toxicity.train(docs, labels)), mixing.mixed_rates(docs, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def test_successors_over_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "default_buckets", lambda _: 2000)
    rows = spark.range(100_000).select((F.col("id") * 7).alias("id"), F.col("id").cast("string").alias("text"))
    wrong = fingerprints.with_next(rows, "id", ["id", "text"]).select(
        "id", "next_id", "next_text", F.when(F.col("id") == 0, 99_999 * 7).otherwise(F.col("id") - 7).alias("due")
    ).where("next_id != due or next_text != string(cast(due / 7 as long)) or next_id is null")
    assert wrong.count() == 0
