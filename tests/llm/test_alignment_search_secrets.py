"""Token alignment, ranked search and secret scans on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.llm import lexical_search, secret_scan, token_alignment

#: Documents with columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, id string, n int, a string, spans string, item long, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", None, 3, 4) for i, t in rows], SCHEMA)


def sentence(rng, size, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " ", "  two  spaces ", "line\r\n\tends\n\n", "<|endoftext|> and <s> are plain text", "naïve 漢字 😀 ﬁne",
             "a mark ▁ that one model takes for a space", "x" * 30_000, *(sentence(rng, n) for n in (1, 5, 50, 400, 4000))]
    return [*enumerate(texts), (7, "a second row with one id"), (None, "no id"), *[(99, "the same row twice")] * 2]


def test_aligned_tokens_match_a_plain_version(spark, rows):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = (token_alignment.rank_tokens(os.path.join(folder, "byte_bpe_50k.tiktoken")),
               token_alignment.piece_tokens(os.path.join(folder, "piece_bpe_32k.model")))

    def ends(ids, tokens):
        return np.cumsum([len(tokens[i]) for i in ids]).tolist()

    plain, linked = [], Counter()
    for i, text in rows:
        a, b = (one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in ids) != f" {text}".encode() for ids, t in zip((a, b), spelled, strict=True)):
            a, b = [], []
        links = [(a[x], b[y]) for y, end in enumerate(ends(b, spelled[1])) for x in [*np.flatnonzero(np.array(ends(a, spelled[0])) == end)]]
        linked.update(links)
        cuts = sorted(set(ends(a, spelled[0])) & set(ends(b, spelled[1])))
        groups = [";".join("|".join(",".join(str(i) for i, e in zip(ids, ends(ids, t), strict=True) if low < e <= high)
                                    for ids, t in zip((a, b), spelled, strict=True))
                           for low, high in zip([0, *cuts], cuts, strict=False))]
        plain.append((i, a, b, links, len(cuts), hashlib.sha256(groups[0].encode()).hexdigest() if a else ""))
    most = {b: max(n for (_, y), n in linked.items() if y == b) for _, b in linked}
    expected = [(i, len(a), len(b), cuts, len(links), sum(linked[x] == most[x[1]] for x in links), sum(linked[x] for x in links), digest)
                for i, a, b, links, cuts, digest in plain]

    got = token_alignment.aligned(table(spark, rows), summary=True).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert sum(not r["n_a"] for r in got) == 3  # null, empty, and the text that doesn't come back
    lists = {r["doc_id"]: r for r in token_alignment.aligned(table(spark, rows)).collect()}
    for i, a, b, links, _, _ in plain:
        if i not in (7, 99):
            row = lists[i]
            assert (row["a"], row["b"]) == (list(a), list(b))
            assert [(a[x], b[y]) for x, y in zip(row["a_last"], row["b_last"], strict=True)] == links
            assert row["count"] == [linked[x] for x in links]


def test_a_perfect_hash_numbers_its_keys_and_knows_no_others():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False).astype(np.uint64)
    number = token_alignment.PerfectHash(keys)
    assert sorted(number(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        number(np.array([10**13], dtype=np.uint64))


def plain_ranks(docs, items, most=10):
    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for i, c in counts:
            size = 10 + 90 * sum(c.values()) * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, i is None, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("whole", [1, 1 << 13])
def test_ranked_documents_match_brute_force(spark, rows, whole, monkeypatch):
    """With small intervals every one is split down to single documents."""
    monkeypatch.setattr(lexical_search, "WHOLE", whole)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 500)
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    rng = random.Random(8)
    docs = [*rows, *((100 + i, sentence(rng, rng.randint(1, 60), "abcd")) for i in range(150)), *((300 + i, "one text, Many copies") for i in range(40))]
    items = [(1, sentence(rng, 30, "abcd")), (2, sentence(rng, 4)), (3, "MANY copies"), (4, None), (5, "..."), (6, "漢字 ends"), (7, "unheard")]
    got = lexical_search.ranked(table(spark, docs), spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranks(docs, items)


def test_fixed_patterns_find_whole_matches_only():
    """All credentials here are made up for the test."""
    text = ('PassWord : "abcdefgh", token=short, api_key=\'A/b+c=d.e-f_g\' toKen: 12345678 AKIA0123456789AB AKIA01 '
            'token=secret: abcdefghij 0123456789abcdef0123456789abcdef0 ſecret=abcdefgh1')
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.pattern_spans(text)]
    assert found == [("assign", 'PassWord : "abcdefgh'), ("assign", "api_key='A/b+c=d.e-f_g"), ("assign", "toKen: 12345678"),
                     ("access", "AKIA0123456789AB"), ("hex", "0123456789abcdef0123456789abcdef0")]


def test_the_network_finds_credentials_that_no_pattern_knows(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(4)

    def key(size=36):
        return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=size))

    def mail():
        return f"{sentence(rng, 1)}.{rng.randint(10, 99)}.mail{rng.randint(1, 9)}.example.com"

    told = [(i, f"{sentence(rng, 9)} secret = '{key()}' {sentence(rng, 5)} {mail()} é") for i in range(400)]
    bare = [(1000 + i, f"é {sentence(rng, 9)} {key()} {sentence(rng, 9)}") for i in range(100)]
    clean = [(2000 + i, f"{sentence(rng, 9)} {mail()} {sentence(rng, 9)}") for i in range(100)]
    odd = [(None, None), (3000, ""), (3000, f"token={'a1' * 40_000}")]
    got = secret_scan.scanned(table(spark, [*told, *bare, *clean, *odd])).collect()
    assert len(got) == 603
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in got if r["doc_id"] != 3000}
    assert all(kinds[i] == ["assign"] for i, _ in told)
    assert sum(kinds[i] == ["learned"] for i, _ in bare) >= 80
    assert sum(bool(kinds[i]) for i, _ in clean) <= 2
    learned = next(r["spans"][0] for r in got if r["doc_id"] == 1000 or kinds.get(r["doc_id"]) == ["learned"])
    assert learned["end"] - learned["start"] == 36
    assert sorted(len(r["spans"]) for r in got if r["doc_id"] == 3000) == [0, 2]  # an assignment, and its value in hexadecimal


def test_the_network_learns_from_every_candidate(spark, monkeypatch):
    """All credentials here are made up for the test; they fill several tasks."""
    monkeypatch.setattr(secret_scan, "PART_CHARS", 5_000)
    rng = random.Random(6)

    def key():
        return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789", k=35)) + "7"

    told = [(i, f"{sentence(rng, 5)} secret = '{key()}' {sentence(rng, 5)}") for i in range(300)]
    clean = [(1000 + i, f"{sentence(rng, 5)} {sentence(rng, 1)}.{i}.mail{i % 9}.example.com") for i in range(200)]
    found = secret_scan.pattern_findings(table(spark, told + clean))
    parts, counts = secret_scan._dealt(found)
    assert parts.groupBy("half").count().where("count > 1").count() == 2
    assert sum(n for (_, confirmed), n in counts.items() if confirmed) == 300
    held = secret_scan.held_scores(parts, secret_scan.train(found)).toPandas()
    assert held.groupby("confirmed")["n"].sum().to_dict() == {0.0: 200, 1.0: 300}
    assert held.loc[held["confirmed"] == 1, "score"].median() > held.loc[held["confirmed"] == 0, "score"].max()


def test_empty_tables(spark):
    docs = table(spark, [(1, "one text")])
    none, item = docs.where(F.lit(False)), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert token_alignment.aligned(none, summary=True).count() == 0
    assert lexical_search.ranked(none, item).count() == 0
    assert lexical_search.ranked(docs, item.where(F.lit(False))).count() == 0
    assert secret_scan.scanned(none).count() == 0
