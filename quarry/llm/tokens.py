"""Byte-level BPE ids of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between white space belongs to the run around it, so such texts are not cut at spaces.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")


class Encoder:
    """Encodes a text to its token ids, packed as unsigned 32-bit integers in native order.

    Apart from runs of white space, a space always begins a new piece of the split pattern, so
    a text's ids are those of its space-separated words. Words already seen come from a table
    of at most ``remembered`` entries. Control strings inside a text are encoded as text.
    """

    def __init__(self, folder: str, remembered: int = 600_000) -> None:
        with open(os.path.join(folder, RANK_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def plain(text: str) -> bytes:
            return array("I", encoding.encode_ordinary(text)).tobytes()

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                ids = plain(" " + word)
                if len(self) < remembered:
                    self[word] = ids
                return ids

        self._plain, self._words = plain, Words()

    def __call__(self, text: str) -> bytes:
        if _SPACE_IN_RUN.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        return self._plain(first) + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """This worker's encoder of the vocabulary in ``folder``."""
    return Encoder(folder)


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or by default the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
