"""Near-duplicate embeddings: rotated binary codes decide which pairs are recomputed.

A unit vector is rotated at random and kept as the signs of its components, with the
inner product of these signs and the vector as correction factor.  The signs of one
vector and the (8-bit) components of another give an unbiased estimate of their cosine,
with a bound on its error.  Pairs whose upper bound stays below the threshold are dropped;
all others are recomputed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.chosen_path import runs_for, similarity_join

LEVELS = 4
BITS = 4
#: Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 4.0


def rotation(dimension: int, seed: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng((seed, dimension)).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def _unit(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    flat = np.concatenate([v.values.to_numpy() for v in vectors]) if len(vectors) else np.zeros(0)
    x = flat.astype(np.float64).reshape(-1, dimension)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(unit: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Path tokens, 8-bit components, their scale and the correction factor of each vector."""
    dimension = unit.shape[1]
    turned = [unit @ rotation(dimension, i) for i in range(1 + -(-tokens * BITS // dimension))]
    signs = (np.concatenate(turned[1:], 1) > 0)[:, :tokens * BITS].reshape(len(unit), tokens, BITS)
    scale = np.abs(turned[0]).max(1) / 127
    noise = np.random.default_rng(dimension).random(turned[0].shape)  # rounding without bias
    components = np.floor(turned[0] / scale[:, None] + noise).clip(-127, 127).astype(np.int8)
    factor = np.abs(turned[0]).sum(1) / np.sqrt(dimension)
    return signs @ (1 << np.arange(BITS)), components, scale, factor


def upper_bounds(components: np.ndarray, scale: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Upper confidence bounds of the cosines of all pairs, from their codes alone."""
    dimension = components.shape[1]
    values = components.astype(np.float32)
    signs = np.where(values > 0, 1, -1) / np.float32(np.sqrt(dimension))
    estimate = (signs @ values.T) * scale / factor[:, None]
    error = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / np.sqrt(max(dimension - 1, 1))
    bound = estimate + CONFIDENCE * error[:, None]
    return np.minimum(bound, bound.T)


def _codes(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for dimension in np.unique(lengths).tolist():
            rows = batch.take(pa.array(np.flatnonzero(lengths == dimension)))
            keys, components, scale, factor = encode(_unit(rows.column("vector"), dimension), tokens)
            n = len(scale)
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), rows.column("content"),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * tokens),
                                         pa.array((keys + (dimension << BITS)).astype(np.int32).ravel())),
                pa.array([x.tobytes() for x in components], pa.binary()), pa.array(scale), pa.array(factor),
            ], ["id", "content", "tokens", "components", "scale", "factor"])


def _by_codes(threshold: float):
    def compare(table: pa.Table):
        codes = table.column("components").to_pylist()
        scale, factor = table.column("scale").to_numpy(), table.column("factor").to_numpy()

        def decide(begin: int, end: int) -> np.ndarray:
            part = codes[begin:end]
            if len({*map(len, part)}) > 1:  # a chance meeting of different dimensions
                return np.ones((end - begin, end - begin), bool)
            part = np.frombuffer(b"".join(part), np.int8).reshape(end - begin, -1)
            return upper_bounds(part, scale[begin:end], factor[begin:end]) >= threshold
        return decide
    return compare


def _by_cosine(threshold: float):
    def compare(table: pa.Table):
        vectors = table.column("vector")

        def decide(begin: int, end: int) -> np.ndarray:
            part = vectors.slice(begin, end - begin).combine_chunks()
            lengths = part.value_lengths().to_numpy()
            linked = np.zeros((end - begin, end - begin), bool)
            for dimension in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == dimension)
                unit = _unit(part.take(pa.array(at)), dimension)
                linked[np.ix_(at, at)] = unit @ unit.T >= threshold
            return linked
        return decide
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Links between vectors of cosine ``threshold`` or more, whatever their labels.

    Takes ``vec_id`` and ``embedding`` (array of numbers); rows that repeat are one vector.
    Vectors without an id link with nothing and share one row.  Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id``
    (smallest vec_id reachable by links, itself included) and ``kept`` (it is that one).
    A vector that is null, empty, zero, or holds null or non-finite components links with
    nothing; so do vectors of different lengths.

    Signs of further rotations choose the paths that bring vectors together; a pair at
    the threshold meets with probability ``recall``, and no pair below it is linked.
    """
    agreement = (1 - np.arccos(threshold) / np.pi) ** BITS
    runs = runs_for(recall, agreement, LEVELS)
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.filter(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)).withColumn("content", F.xxhash64("vector"))
    sketches = usable.mapInArrow(
        lambda batches: _codes(batches, runs * LEVELS),
        "id long, content long, tokens array<int>, components binary, scale double, factor double")
    found = similarity_join(sketches, rows, runs, LEVELS, _by_codes(threshold), _by_cosine(threshold))
    return found.withColumnRenamed("id", "vec_id").drop("class_id")
