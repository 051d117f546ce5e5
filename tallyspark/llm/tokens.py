"""Fast token ids of whole texts: words are encoded once and remembered."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

# A space between two of these chunks starts a new token whatever stands around it; where
# white space goes on both before and after a space, the tokenizer may join it all.
_BREAK = re.compile(r"(?<!\s) | (?=\S)")
_JOINED = re.compile(r"\s (?!\S)")
REMEMBERED = 250_000
# How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer itself does.

    The file holds a byte-level BPE vocabulary whose ids follow the order of its merges.
    New words go through tiktoken, which merges them faster; those that hold a special
    token's string go through the tokenizer.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _ids(self, piece: str) -> list[int]:
        if self.special.search(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        return self.words.encode_ordinary(piece)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, out = self.known, []
        for text in texts:
            first, *rest = _BREAK.split(text) if text and _JOINED.search(text) else (text or "").split(" ")
            pieces = [first, *[" " + x for x in rest]]
            for piece in {*pieces}.difference(known):
                ids = self._ids(piece)
                known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            out.append(b"".join(map(known.__getitem__, pieces)))
        return out


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder per process and vocabulary file."""
    return Encoder(path)
