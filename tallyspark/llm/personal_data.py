"""Personal data in texts: fixed patterns, and a segment model for other notations."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.segment_crf import Candidate, Segment, SegmentCRF
from tallyspark.llm.storage import hash_sample
from tallyspark.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
Span = tuple[str, int, int]

MAX_TOKENS = 16
MAX_CHARACTERS = 80
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRACE = re.compile(r"[0-9@]")
_CHUNK = re.compile(r"[^ \t-\r]+")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|(?s:.)")
_DATE = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9])")
_NATIONAL = re.compile(r"\+[0-9]{1,3}[ .-]")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that hold its further rule."""
    found: list[Span] = []
    taken = after_sign = 0
    at = text.find("@")
    while at >= 0:
        before = text[max(taken, after_sign):at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", at - local, domain.end()))
            taken = domain.end()
        after_sign = at + 1
        at = text.find("@", max(taken, after_sign))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def traces(text: str) -> Iterator[tuple[int, int]]:
    """Runs of space-separated chunks that each hold a digit or an at sign."""
    begin = end = -1
    for chunk in _CHUNK.finditer(text):
        if not _TRACE.search(chunk[0]):
            continue
        if begin >= 0 and chunk.start() == end + 1 and text[end] == " ":
            end = chunk.end()
            continue
        if begin >= 0:
            yield begin, end
        begin, end = chunk.span()
    if begin >= 0:
        yield begin, end


def _size(n: int) -> str:
    return str(n) if n < 4 else "4-6" if n < 7 else "7-8" if n < 9 else "9-12" if n < 13 else "13-19" if n < 20 else "20+"


def candidates(text: str) -> tuple[list[int], list[Candidate]]:
    """Token bounds of a trace, and the spans in it that can be an entity at all."""
    bounds = [m.start() for m in _TOKEN.finditer(text)] + [len(text)]
    found = []
    for i, start in enumerate(bounds[:-1]):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(bounds) - 1) + 1):
            span = text[start:bounds[j]]
            if len(span) > MAX_CHARACTERS:
                break
            digits, signs = len(_digits(span)), span.count("@")
            plain = re.fullmatch(r"[0-9 ().+-]+", span)
            inside = not span[-1].isalnum() or (text[bounds[j]:bounds[j] + 1].isalnum() or text[max(start - 1, 0):start].isalnum())
            if signs > 1 or inside or _DATE.search(span) or not (digits > 6 and plain or signs and " " not in span):
                continue
            groups = re.findall(r"[0-9]+", span)
            shape = re.sub(r"[0-9]+", "0", re.sub(r"[A-Za-z][A-Za-z0-9._%+-]*", "a", span))
            sides = [text[start - 1:start], text[bounds[j]:bounds[j] + 1]]
            found.append((i, j, (
                "any", f"shape {shape}", f"digits {_size(digits)}", f"groups {min(len(groups), 5)}",
                f"last group {_size(len(groups[-1]) if groups else 0)}",
                f"check sum {digits > 12 and passes_luhn(_digits(span))}",
                f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
                *(f"{side} {'letter or digit' if c.isalnum() else 'space' if c in ('', ' ') else c}"
                  for side, c in zip(("left", "right"), sides, strict=True)))))
    return bounds, found


def _example(text: str) -> tuple[int, list[Candidate], set[Segment]]:
    bounds, spans = candidates(text)
    number = {b: i for i, b in enumerate(bounds)}
    wanted = {(number.get(s), number.get(e), kind) for kind, s, e in pattern_spans(text)}
    known = {(i, j) for i, j, _ in spans}
    return len(bounds) - 1, spans, {x for x in wanted if x[:2] in known}


def _without_prefix(example: str) -> tuple[int, list[Candidate], set[Segment]] | None:
    """The example with its phone number in national notation, still marked as one."""
    phone = next((x for x in pattern_spans(example) if x[0] == "phone"), None)
    if phone is None or not (prefix := _NATIONAL.match(example, phone[1])):
        return None
    text = example[:phone[1]] + example[prefix.end():]
    bounds, spans = candidates(text)
    number = {b: i for i, b in enumerate(bounds)}
    at = number.get(phone[1]), number.get(phone[2] - len(prefix[0])), "phone"
    return (len(bounds) - 1, spans, {at}) if at[:2] in {(i, j) for i, j, _ in spans} else None


def train_span_model(docs: DataFrame, train_documents: int = 5000, train_traces: int = 400) -> SegmentCRF:
    """Learn from what the patterns find in about ``train_documents`` documents.

    Each phone number is also shown without its country prefix, so that the model finds
    that notation, which no pattern covers.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = {t[a:b] for t in part.column("text").to_pylist() if t for a, b in traces(t) if b - a < 200}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["trace"])

    sample = (hash_sample(docs.select("doc_id", "text"), train_documents).mapInArrow(task, "trace string")
              .distinct().orderBy(F.xxhash64("trace"), "trace").limit(train_traces))
    texts = [r[0] for r in sample.collect()]
    examples = [*map(_example, texts), *filter(None, map(_without_prefix, texts))]
    return SegmentCRF(KINDS).fit([x for x in examples if x[1]])


def find_spans(text: str | None, model: SegmentCRF) -> list[tuple[str, int, int, bool]]:
    """Spans by kind and start; those of the patterns, and others of the model clear of them."""
    if not text or not _TRACE.search(text):
        return []
    base = pattern_spans(text)
    found = [(*x, True) for x in base]
    covered = sorted((s, e) for _, s, e in base)
    for begin, end in traces(text):
        bounds, spans = candidates(text[begin:end])
        for i, j, kind in model.decode(len(bounds) - 1, spans) if spans else ():
            start, stop = begin + bounds[i], begin + bounds[j]
            if not any(s < stop and start < e for s, e in covered):
                found.append((kind, start, stop, False))
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(docs: DataFrame, model: SegmentCRF, redact: bool = False) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (code points, end exclusive), by_pattern.

    Kinds are email, ip, card and phone.  A null or empty text has no spans.  With
    ``redact``, each span in ``text`` is replaced by its kind, as in ``[email]``; where
    spans overlap, the first one names the whole.  A column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    columns = docs.columns

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("by_pattern", pa.bool_())]))
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            spans = [find_spans(t, model) for t in texts]
            out = {c: part.column(c) for c in columns}
            if redact:
                out["text"] = pa.array([redacted(t, s) if s else t for t, s in zip(texts, spans, strict=True)],
                                       pa.string())
            rows = [[dict(zip(("kind", "start", "end", "by_pattern"), x, strict=True)) for x in s] for s in spans]
            yield pa.RecordBatch.from_arrays([*out.values(), pa.array(rows, kind)], [*columns, "spans"])

    found = T.StructType.fromDDL(f"spans {SPANS}")
    return docs.mapInArrow(task, T.StructType([*docs.schema.fields, *found.fields]))


def redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda x: x[1]):
        if start >= at:
            parts += text[at:start], f"[{kind}]"
        at = max(at, end)
    return "".join([*parts, text[at:]])
