"""Token ids inside Spark's Python workers: byte-level BPE, and pieces with byte fallback."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for a slower library that takes white space of any length.
VOCABULARY_JSON = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Splits a text into the pieces that are merged one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The fast library gives up on white space of about a million characters.
LONG_SPACE_CHARS = 100_000
LONG_SPACE = re.compile(r"(?:^|\S)\s{%d}" % LONG_SPACE_CHARS)


def _folder(tokenizer_dir: str | None) -> str:
    return tokenizer_dir or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    ranks = _ranks(path)
    return tiktoken.Encoding("bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=4)
def _patient_encoding(path: str, plain: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def encode(text: str, tokenizer_dir: str | None = None, plain: bool = False) -> list[int]:
    """Ids of a text; with ``plain`` the name of a special token in it is ordinary text."""
    folder = _folder(tokenizer_dir)
    if len(text) >= LONG_SPACE_CHARS and LONG_SPACE.search(text):
        tokenizer = _patient_encoding(os.path.join(folder, VOCABULARY_JSON), plain)
        return tokenizer.encode(text, add_special_tokens=False).ids
    encoding = _encoding(os.path.join(folder, VOCABULARY))
    if plain or END_OF_TEXT not in text:
        return encoding.encode_ordinary(text)
    return encoding.encode(text, allowed_special="all")


def token_ids(text: str | None, tokenizer_dir: str | None, end_id: int) -> np.ndarray:
    """Ids of a text (NULL: none) followed by ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer_dir`` is a folder that every worker sees; by default the one
    that the environment variable TOKENIZER_DIR names there.
    """
    return np.array([*encode(text or "", tokenizer_dir), end_id], dtype="<u4")


@lru_cache(maxsize=2)
def token_bytes(tokenizer_dir: str | None = None) -> list[bytes]:
    """The bytes that each id of ``encode`` stands for."""
    ranks = _ranks(os.path.join(_folder(tokenizer_dir), VOCABULARY))
    return sorted(ranks, key=ranks.get)


@lru_cache(maxsize=2)
def piece_model(tokenizer_dir: str | None = None):
    """The piece tokenizer and the bytes of each of its ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(_folder(tokenizer_dir), PIECE_MODEL))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    content = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]
    return model, content


def cut_points(length: int, capacity: int) -> list[int]:
    """Starts of a document's pieces: full ones, after a shorter first one if the length needs it."""
    if length <= capacity:
        return [0]
    first = length % capacity
    return ([0] if first else []) + list(range(first, length, capacity))
