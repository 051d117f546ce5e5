"""Language identification in two steps: the language family, then the language.

Linear support vector machines decide between two groups at a time, on the frequencies of
a text's letter trigrams (folded to lower case, hashed).  Those of the first step tell
families apart; those of the second tell apart the related languages of one family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.words import text_slices

UNDETERMINED = "und"
BUCKET_BITS = 13
#: Frequencies times this give vectors of about unit length for texts of usual size.
SCALE = 10.0
# Codes of related languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
}


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members.split()), language)


@lru_cache(1)
def _folded() -> np.ndarray:
    """The lower-case code point of each letter, 0 for every other character."""
    points = np.zeros(0x110000, np.uint32)
    for i in range(len(points)):
        if (c := chr(i)).isalpha():
            points[i] = ord(c.lower()[0])
    return points


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the trigrams around each letter, and each text's bounds in them."""
    joined = "\n".join([x or "" for x in texts]) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = np.zeros(len(points) + 2, np.uint32)
    folded[1:-1] = _folded()[points]
    hashed = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1]) * np.uint32(0x85EBCA6B) + folded[2:]
    buckets = (hashed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)
    letters = np.flatnonzero(folded[1:-1])
    ends = np.cumsum([len(x or "") + 1 for x in texts])
    return buckets[letters], np.searchsorted(letters, np.concatenate([[0], ends]))


def train_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by dual coordinate descent."""
    sign = np.where(positive, 1.0, -1.0)
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    norm = np.einsum("ij,ij->i", x, x) + 1 / (2 * cost)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            slope = sign[i] * (x[i] @ weights) - 1 + dual[i] / (2 * cost)
            step = max(dual[i] - slope / norm[i], 0.0) - dual[i]
            if step:
                dual[i] += step
                weights += step * sign[i] * x[i]
    return weights


@dataclass
class LanguageModel:
    """Languages by family; a weight per trigram for each pair of families or relatives."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        buckets, bounds = trigrams(texts)
        letters = np.diff(bounds)
        filled = np.flatnonzero(letters)
        margins = np.zeros((len(self.pairs), len(texts)))
        for margin, weights in zip(margins, self.weights, strict=True):
            if len(filled):
                margin[filled] = SCALE * np.add.reduceat(weights[buckets], bounds[filled]) / letters[filled]
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        sure = 1 / (1 + np.exp(-4 * margins))
        won = {pair: s for pair, s in zip(self.pairs, sure, strict=True)}
        for i in filled.tolist():
            if self.families:
                family, a = self._winner([*self.families], won, i)
                languages[i], b = self._winner(self.families[family], won, i)
                scores[i] = a * b
        return languages, scores

    @staticmethod
    def _winner(names: list[str], won: dict[tuple[str, str], np.ndarray], i: int) -> tuple[str, float]:
        """The name with most duels won, and how sure its closest duel is."""
        duels = {name: [won[p][i] if p[0] == name else 1 - won[p][i]
                        for p in combinations(names, 2) if name in p] for name in names}
        best = max(names, key=lambda name: (sum(x > 0.5 for x in duels[name]), sum(duels[name])))
        return best, min(duels[best], default=1.0)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        buckets, bounds = trigrams(part.column("text").to_pylist())
        rows = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("lang"), pa.array([x for x, _ in rows], pa.list_(pa.int32())),
             pa.array([n for _, n in rows], pa.list_(pa.int32()))], ["lang", "buckets", "counts"])


def train_language_model(labelled: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn from about ``per_language`` texts of each ``lang``, drawn by a hash of ``doc_id``."""
    labelled = labelled.filter("lang is not null and text is not null")
    share = F.least(F.lit(1.0), per_language / F.count("*")).alias("share")
    shares = {r["lang"]: r["share"] for r in labelled.groupBy("lang").agg(share).collect()}
    if not shares:
        return LanguageModel({}, [], np.zeros((0, 1 << BUCKET_BITS)))
    wanted = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(s)) for lang, s in shares.items()))
    sample = (labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < wanted * (1 << 20))
              .select("lang", "text").mapInArrow(_counts, "lang string, buckets array<int>, counts array<int>")
              .filter("size(buckets) > 0").toArrow())
    x = np.zeros((sample.num_rows, 1 << BUCKET_BITS), np.float32)
    for row, buckets, counts in zip(x, sample.column("buckets").to_pylist(), sample.column("counts").to_pylist(),
                                    strict=True):
        row[buckets] = counts
    x *= SCALE / x.sum(1, keepdims=True)
    language = np.array(sample.column("lang").to_pylist(), object)
    families: dict[str, list[str]] = {}
    for name in sorted({*language.tolist()}):
        families.setdefault(family_of(name), []).append(name)
    family = np.array([family_of(name) for name in language], object)
    pairs, weights = [], []
    for of, names in [(family, [*families]), *((language, names) for names in families.values())]:
        for a, b in combinations(names, 2):
            rows = (of == a) | (of == b)
            pairs.append((a, b))
            weights.append(train_svm(x[rows], of[rows] == a))
    return LanguageModel(families, pairs, np.array(weights).reshape(len(pairs), 1 << BUCKET_BITS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); every whole text is read.

    The prediction is ``und`` with score 0 for a text that is null or has no letter, and
    for all texts if the model has learned no language.  Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            languages, scores = model.predict(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(languages), pa.array(scores)],
                [*columns, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(task, schema)
