"""Renders conversations for training, with token masks that follow the assistants' texts.

A conversation is rendered as a whole and encoded once. The encoder tells the characters
behind each token; both tokens and turns are in order, so a binary search finds the
tokens of each assistant text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.tables import in_groups

HEAD, MIDDLE, TAIL = "### ", ": ", " </turn>\n"
_CONTROL = re.compile(r"[\\#<:]")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*) </turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` with a backslash before every character that could begin or end a marker."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where each turn's text stands in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{HEAD}{escaped(role)}{MIDDLE}", escaped(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TAIL]
        at = spans[-1][1] + len(TAIL)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in _TURN.finditer(formatted)]


def token_spans(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """First and last-but-one token of each character span; ``offsets`` are the tokens' characters."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    return np.stack([first, np.where(spans[:, 0] < spans[:, 1], np.maximum(first, last), first)], axis=1)


def masked_texts(formatted: str, offsets: np.ndarray, mask: list[dict]) -> list[str]:
    """The texts under the loss mask. A token may reach over a text's edge; the mask's characters cut it."""
    out = []
    for m in mask:
        if m["first_token"] < m["end_token"]:
            start = max(m["first_char"], int(offsets[m["first_token"], 0]))
            end = min(m["end_char"], int(offsets[m["end_token"] - 1, 1]))
            out.append(unescaped(formatted[start:end]))
    return out


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True  # their names in a text are ordinary text
    return found


def formatted(turns: DataFrame, tokenizer_path: str | None = None, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, input_ids, token_chars, loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Turns come by number, equal numbers by role and text; repeated rows stay. Null roles and
    texts are empty. ``token_chars`` holds the first and end character of every token one
    after the other. ``loss_mask`` has a row for each text of ``loss_role``: its tokens and
    its characters. A conversation is one training example, so its turns meet in one task.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        roles, texts = rows["role"].to_list(), rows["text"].to_list()
        text, spans = render(list(zip(roles, texts, strict=True)))
        encoded = _tokenizer(path).encode(text, add_special_tokens=False)
        offsets = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
        chars = np.array(spans, dtype=np.int64)[[r == loss_role for r in roles]]
        mask = [{"first_token": int(t[0]), "end_token": int(t[1]), "first_char": int(c[0]), "end_char": int(c[1])}
                for t, c in zip(token_spans(offsets, chars), chars, strict=True)]
        return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1].to_numpy(), "formatted": [text],
                             "input_ids": [encoded.ids], "token_chars": [offsets.ravel()], "loss_mask": [mask]})

    kind = turns.schema["conv_id"].dataType.simpleString()
    clean = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(
        in_groups(["conv_id"], work),
        f"conv_id {kind}, formatted string, input_ids array<int>, token_chars array<long>, "
        "loss_mask array<struct<first_token: int, end_token: int, first_char: int, end_char: int>>"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read from the formatted text and its mask.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break;
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                turns = parse(r.formatted)
                loss = "".join(masked_texts(r.formatted, np.asarray(r.token_chars).reshape(-1, 2), r.loss_mask))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((r.conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(r.formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInPandas(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
