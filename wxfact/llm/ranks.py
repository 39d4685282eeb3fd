"""Token ids from a byte-level vocabulary given as ranks."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import SparkFiles

# How the vocabulary's training texts were split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RankEncoder:
    """Encodes texts; the strings in ``special`` have ids of their own where they stand in a text."""

    def __init__(self, path: str, special: dict[str, int]) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.raw = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.raw[rank] = token
        self.special = set(special)
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        present = {s for s in self.special if s in text}
        return self.encoding.encode_to_numpy(text, allowed_special=present, disallowed_special=())


@lru_cache(maxsize=4)
def shipped_encoder(name: str, special: tuple[tuple[str, int], ...] = ()) -> RankEncoder:
    """The encoder for a rank file sent with ``SparkContext.addFile``, once for each worker."""
    return RankEncoder(SparkFiles.get(name), dict(special))
