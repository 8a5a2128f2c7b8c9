"""Token ids of texts under a tokenizer file, for use inside tasks."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache
from importlib.metadata import version

import numpy as np

#: How byte-level tokenizers of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str) -> str:
    """A tokenizer file by name, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_version(path: str) -> str:
    """A digest that changes with the tokenizer file or the library that reads it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + f"{library} {version(library)}".encode()).hexdigest()


def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to its ids, as the file's own library gives them by default, none added.

    ``.model`` files run on sentencepiece, ``.json`` files on tokenizers.  A plain byte-level
    vocabulary from a ``.json`` file runs on tiktoken, which returns the same ids in about a
    fifth of the time.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda text: np.array(pieces.encode(text, num_threads=1), np.uint32)
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    if ranks := _byte_ranks(described):
        from tiktoken import Encoding

        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        fast = Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return np.array(fast.encode(text, allowed_special="all"), np.uint32)
            except ValueError:  # its pattern search gives up on about a million white-space characters in a row
                return _library_ids(path, text)

        return encode
    return lambda text: _library_ids(path, text)


@lru_cache(maxsize=4)
def _library_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _library_ids(path: str, text: str) -> np.ndarray:
    return np.array(_library_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def _byte_ranks(described: dict) -> dict[bytes, int] | None:
    """Byte strings and their ids where the ids alone decide the merges; None for any other tokenizer."""
    model, split = described["model"], described["pre_tokenizer"] or {}
    plain = (
        model["type"] == "BPE" and described["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        and not split.get("add_prefix_space") and not model.get("dropout") and not model.get("ignore_merges")
        and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
        and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in described["added_tokens"])
    )
    if not plain:
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(merges)) or len(merges) + 256 != len(model["vocab"]):
        return None
    # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
