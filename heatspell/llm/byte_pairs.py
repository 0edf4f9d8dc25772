"""Byte-level BPE encoding inside tasks, from a rank file (``<base64 token> <id>`` lines)."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"


def ranks_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; one copy per Python worker.  Special strings in a text are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> np.ndarray:
    """Number of text bytes behind each token id."""
    encoding = encoder(path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)


@lru_cache(maxsize=2)
def thorough_encoder(path: str) -> Tokenizer:
    """The same vocabulary from the ``.json`` file beside the rank file: slower, but for texts of any kind."""
    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")


def encode(path: str, text: str) -> np.ndarray:
    """Token ids of a whole text."""
    try:
        return encoder(path).encode_to_numpy(text).astype(np.uint32)
    except ValueError:
        # The splitting pattern gives up on about a million blanks in a row.
        return np.array(thorough_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)
