"""Byte-level tokenizers from rank files, for tasks that get the file's contents."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import tiktoken

from honeyflow.llm.token_shards import PIECE, SPLIT

RANKS = "byte_bpe_50k.tiktoken"
END_MARK = "<|endoftext|>"


def read_vocabulary(name: str = RANKS, folder: str | None = None) -> bytes:
    """The contents of tokenizer file ``name`` in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file; the id after the last rank stands for the end mark."""
    table = token_bytes(ranks)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_MARK: len(table)})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut before white space, where no token can cross."""
    at = 0
    while len(text) - at > size:
        to = at + size
        while to < len(text) and not (text[to].isspace() and not text[to - 1].isspace()):
            to += 1
        yield text[at:to]
        at = to
    yield text[at:]
