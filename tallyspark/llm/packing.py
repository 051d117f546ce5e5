"""Packing documents into windows of tokens with minimum bin slack.

Only the lengths of pieces matter for packing, and there are at most as many lengths as a
window has tokens.  So the plan is made on the driver from a histogram of lengths, whose
size does not depend on the data, and every piece finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.tokens import encoder
from tallyspark.llm.words import text_slices

#: length, first rank, pieces per window, first window, offset in the window
Place = tuple[int, int, int, int, int]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as any choice of them can.

    Bit i of a set says that some choice adds up to i.  Long pieces are tried first, in
    bundles of 1, 2, 4 ... so that every number of them can be reached.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left:
            n = min(bundle, left)
            steps.append((length, n, reached))
            reached |= (reached << (length * n)) & mask
            left, bundle = left - n, bundle * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            total -= length * n
            chosen[length] = chosen.get(length, 0) + n
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> list[Place]:
    """Places for all pieces: each window starts with the longest piece left, then is filled."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    places, windows = [], 0
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        chosen = fullest({x: n for x, n in rest.items() if n}, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            places.append((length, used[length], n, windows, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        windows += times
    return places


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, window: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    seen = np.zeros(window + 1, np.int64)
    end = np.array([end_id], "<u4").tobytes()
    for rows in text_slices(batches):
        ids = [x + end for x in encoder(tokenizer).encode(rows.column("text").to_pylist())]
        tokens = np.array([len(x) // 4 for x in ids])
        per_text = -(-tokens // window)
        text = np.repeat(np.arange(len(ids)), per_text)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * window
        length = np.minimum(tokens[text] - start, window)
        cut = [ids[t][4 * a:4 * (a + n)] for t, a, n in zip(text.tolist(), start.tolist(), length.tolist(), strict=True)]
        order = np.argsort(length, kind="stable")
        number = np.empty_like(order)
        grouped = length[order]
        number[order] = np.arange(len(order)) - np.searchsorted(grouped, grouped)
        number += seen[length]
        seen += np.bincount(length, minlength=window + 1)
        columns = {"doc_id": rows.column("doc_id").take(pa.array(text)), "start": pa.array(start),
                   "length": pa.array(length), "ids_crc32": pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                   "doc_tokens": pa.array(tokens[text]),
                   "part": pa.array(np.full(len(text), part, np.int32)), "number": pa.array(number)}
        if with_ids:
            flat = pa.array(np.frombuffer(b"".join(cut), "<i4"))
            bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds), flat)
        yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   with_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces and place each in a sequence of at most ``window`` tokens.

    Takes ``doc_id`` and ``text``.  A document's tokens are those of the vocabulary file
    ``tokenizer``, then ``end_id``; a null or empty text has only that one.  Long
    documents fill whole sequences; what is left of each is packed with minimum slack.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence)
    and, with ``with_ids``, ``ids``.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, number long"
              + ", ids array<int>" * with_ids)
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end_id, window, with_ids), schema), "pieces")
    in_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r[0]: r[1] for r in in_part.groupBy("length").agg(F.sum("n")).collect()}
    places = np.array(sorted(plan_windows(counts, window)), np.int64).reshape(-1, 5)
    before = in_part.select("part", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    columns = [c for c in pieces.columns if c not in ("part", "number")]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        keys = (places[:, 0] << 48) + places[:, 1]
        _, first, per_window, sequence, offset = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
        turn, slot = np.divmod(rank - first, per_window)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + slot * length)],
                                          ["sequence_id", "offset"])

    return (pieces.join(before, ["part", "length"])
            .select(*columns, place("length", F.col("number") + F.col("before")).alias("place"))
            .select(*columns, "place.*"))
