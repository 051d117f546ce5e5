"""Packing, vectors, conversations and archives: exact round trips and brute force."""

import gzip
import os

import numpy as np
import pytest

from tallyspark.llm import chat_format, near_vectors, packing, queries, warc

TEXTS = [None, "", "word " * 5000, "a  b\n \n c   ", "<|endoftext|> x", "é 🙂", "same", "same"]


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(list(enumerate(TEXTS * 10)), "doc_id long, text string")
    rows = packing.pack_documents(docs, queries.vocabulary()).orderBy("sequence_id", "offset").collect()
    encode = Tokenizer.from_file(queries.vocabulary()).encode
    pieces, at = {}, {}
    for r in rows:
        assert r.offset == at.get(r.sequence_id, 0) and r.length == len(r.ids)
        at[r.sequence_id] = r.offset + r.length
        pieces.setdefault(r.doc_id, {})[r.start] = r.ids
    assert max(at.values()) <= 2048
    for i, text in enumerate(TEXTS * 10):
        ids = [x for _, piece in sorted(pieces[i].items()) for x in piece]
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 1]


def test_windows_are_as_full_as_any_choice_makes_them():
    assert packing.fullest({3: 2, 5: 1, 9: 4}, 8) == {5: 1, 3: 1}
    assert sum(k * n for k, n in packing.fullest({4: 3, 6: 2}, 15).items()) == 14
    places = packing.plan_windows({7: 3, 3: 5, 10: 1}, 10)
    assert len({w for _, _, _, w, _ in places}) >= 3 and sum(p[0] == 10 for p in places) == 1


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(40, 16))
    rows = [(i, [float(x) for x in centers[i % 40] + draw.normal(size=16) * (i % 3) * 0.1]) for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [1.0, 2.0], [1e-200] * 16, [1e200] * 16]
    data = spark.createDataFrame([*rows, *enumerate(odd, 300)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(data).collect()}
    x = np.array([v for _, v in rows] + [[1.0] * 16] * 2)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    assert [found[i] for i in range(300)] == links[:300].tolist()
    assert [found[i] for i in range(300, 309)] == [0, 0, 0, 0, 0, 1, 1, links[300], links[301]]


def test_upper_bounds_hold():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    _, components, scale, factor = near_vectors.encode(x, 4)
    assert (near_vectors.upper_bounds(components, scale, factor) >= x @ x.T).mean() > 0.999


def test_conversations_read_back_and_mask_only_the_assistant(spark):
    # Made-up turns, some of them with the template's control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant"), (1, 1, "assistant", r"<\|im_end|> é🙂 <|x"),
             (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "assistant", "b"), (2, None, None, "lone")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(rows, queries.vocabulary())
    back = {r.conv_id: r for r in chat_format.read_conversations(formatted, queries.vocabulary()).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r, t or "") for _, _, r, t in turns[:5]]
    assert back[1].trained == [turns[1][3], "b"] and back[2].trained == []


def test_archives_read_back(spark):
    page = "<html>é</html>" * 20
    rows = [(5, "http://a/", page), (3, None, page), (9, "http://b/\r\nX: y", None), (4, "", "s"), (6, "", "s")]
    records = {r.headers["WARC-Record-ID"]: r for r in warc.archive_and_read(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert records["<urn:page:5>"].headers["WARC-Refers-To"] == "<urn:page:3>"
    assert records["<urn:page:3>"].payload.decode() == page
    assert [records[f"<urn:page:{i}>"].record_type for i in (9, 4, 6)] == ["response"] * 3


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_skips_only_the_damage(packed):
    # Archives are made up and then damaged on purpose.
    def record(i):
        body = os.urandom(500) if i == 1 else b"text %d" % i
        plain = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"
        return gzip.compress(plain, mtime=0) if packed else plain

    parts = [record(i) for i in range(4)]
    broken = bytearray(parts[1])
    broken[8 if packed else 3] ^= 0xFF
    broken[-12] ^= 0xFF
    data = parts[0] + bytes(broken) + parts[2] + parts[3][:-9]
    found = list(warc.salvage(data))
    assert [x[3] for x in found] == [b"text 0", None, b"text 2", None]
    assert found[1][:2] == (len(parts[0]), len(parts[1]))
    assert found[3][:2] == (len(data) - len(parts[3]) + 9, len(parts[3]) - 9)
    assert list(warc.salvage(b"")) == []
