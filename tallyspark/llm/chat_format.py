"""Conversations as token ids with a loss mask that covers what the assistant says.

A conversation is written as one text in which control tokens enclose each turn's role and
text.  It is encoded once, with the characters that each token covers; binary search in
these finds the tokens of a turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_PLAIN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
FORMATTED = "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    r"""Keep control strings out of a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@lru_cache(2)
def chat_tokenizer(path: str):
    """The vocabulary of ``path`` with the control strings as tokens after its last one."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False, special=True) for x in CONTROLS])
    return tokenizer


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, np.ndarray]:
    """The whole conversation and the bounds of the texts that ``trained_role`` says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{BEGIN}{escape(role)}{MIDDLE}", escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Tokens (begin, end) that share a character with a span; both are sorted."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    filled = spans[:, 1] > spans[:, 0]
    change = np.bincount(first[filled], minlength=len(offsets) + 1)
    return np.cumsum(change - np.bincount(last[filled], minlength=len(offsets) + 1))[:-1] > 0


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids`` and ``loss_mask``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in the order of
    ``turn``, null first, ties by role and text; repeated rows are turns of their own.  A
    null role or text is empty.  Control strings inside roles and texts are escaped.  The
    mask covers each text of ``trained_role`` and nothing else.
    """
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chat_tokenizer(tokenizer).encode
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts, ids, masks = [], [], []
                for rows in part.column("turns").to_pylist():
                    text, spans = render([(r["role"], r["text"]) for r in rows], trained_role)
                    found = encode(text, add_special_tokens=False)
                    texts.append(text)
                    ids.append(found.ids)
                    masks.append(mask_tokens(np.array(found.offsets), spans))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "formatted", "ids", "loss_mask"])

    return whole.mapInArrow(task, FORMATTED)


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read token ids and masks back: adds ``turns`` (role, text) and ``trained``.

    ``formatted`` stays beside them.  ``trained`` holds, in order, the text under each unbroken run of the loss mask.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = chat_tokenizer(tokenizer).decode
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, trained = [], []
            for ids, mask in zip(batch.column("ids").to_pylist(), batch.column("loss_mask").to_pylist(), strict=True):
                found = _TURN.findall(decode(ids, skip_special_tokens=False))
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in found])
                edges = np.flatnonzero(np.diff(np.array([False, *mask, False]).astype(np.int8))).tolist()
                trained.append([unescape(decode(ids[a:b], skip_special_tokens=False))
                                for a, b in zip(edges[::2], edges[1::2], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, kind),
                 pa.array(trained, pa.list_(pa.string()))], ["conv_id", "formatted", "turns", "trained"])

    return formatted.select("conv_id", "formatted", "ids", "loss_mask").mapInArrow(
        task, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, trained array<string>")
