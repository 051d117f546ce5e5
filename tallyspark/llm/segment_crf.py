"""A semi-Markov conditional random field: it scores whole segments, not single tokens.

A sequence is cut into segments.  Most are single tokens outside any entity, with score
0; the others are candidates with features of the whole span.  Cutting points and types
are chosen together, and a candidate has a bounded number of tokens, so decoding takes
time in proportion to the sequence.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

#: (first token, token after the last, features); sorted by the end.
Candidate = tuple[int, int, tuple[str, ...]]
#: (first token, token after the last, type)
Segment = tuple[int, int, str]


def _sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


@dataclass
class SegmentCRF:
    types: tuple[str, ...]
    weights: dict[tuple[str, str], float] = field(default_factory=dict)

    def score(self, features: tuple[str, ...], kind: str) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def decode(self, length: int, candidates: list[Candidate]) -> list[Segment]:
        """The best cut of ``length`` tokens, without the tokens outside entities."""
        ending = defaultdict(list)
        for start, end, features in candidates:
            kind = max(self.types, key=lambda t: self.score(features, t))
            ending[end].append((start, kind, self.score(features, kind)))
        best, back = [0.0], [None]
        for end in range(1, length + 1):
            value, choice = best[-1], None
            for start, kind, score in ending.get(end, ()):
                if best[start] + score > value:
                    value, choice = best[start] + score, (start, end, kind)
            best.append(value)
            back.append(choice)
        found, at = [], length
        while at:
            if back[at]:
                found.append(back[at])
            at = back[at][0] if back[at] else at - 1
        return found[::-1]

    def _slope(self, length: int, candidates: list[Candidate], gold: set[Segment]) -> dict[tuple[str, str], float]:
        """Gradient of the log-likelihood of one sequence."""
        scored = [(s, e, f, k, self.score(f, k)) for s, e, f in candidates for k in self.types]
        ending, starting = defaultdict(list), defaultdict(list)
        for x in scored:
            ending[x[1]].append(x)
            starting[x[0]].append(x)
        ahead, behind = [0.0], [0.0] * (length + 1)
        for end in range(1, length + 1):
            ahead.append(_sum([ahead[-1], *(ahead[s] + v for s, _, _, _, v in ending.get(end, ()))]))
        for start in range(length - 1, -1, -1):
            behind[start] = _sum([behind[start + 1], *(behind[e] + v for _, e, _, _, v in starting.get(start, ()))])
        slope: dict[tuple[str, str], float] = defaultdict(float)
        for start, end, features, kind, value in scored:
            change = ((start, end, kind) in gold) - math.exp(ahead[start] + value + behind[end] - ahead[length])
            if abs(change) > 1e-4:
                for f in features:
                    slope[kind, f] += change
        return slope

    def fit(self, sequences: list[tuple[int, list[Candidate], set[Segment]]], passes: int = 15,
            rate: float = 0.5, penalty: float = 1e-3) -> SegmentCRF:
        """Maximum likelihood by adaptive gradient steps, one sequence at a time."""
        seen: dict[tuple[str, str], float] = defaultdict(float)
        for _ in range(passes):
            for length, candidates, gold in sequences:
                for key, g in self._slope(length, candidates, gold).items():
                    g -= penalty * self.weights.get(key, 0.0)
                    seen[key] += g * g
                    self.weights[key] = self.weights.get(key, 0.0) + rate * g / math.sqrt(seen[key] + 1e-8)
        return self
