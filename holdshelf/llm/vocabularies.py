"""Loaders for public tokenizer files, which are read on the driver and shipped with the tasks."""

import base64
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from holdshelf.llm.arrays import flatten_bytes, lengths_to_offsets

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits and other symbols.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Vocabulary(Protocol):
    """A tokenizer for individual words. ``is_fallback`` flags the byte-fallback token ids."""

    name: str
    is_fallback: np.ndarray

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word as if preceded by a space. Return token ids and per-word offsets."""


class SentencePieceVocabulary:
    """A SentencePiece ``.model`` vocabulary that encodes with the model's own algorithm."""

    def __init__(self, path: str):
        self.name = Path(path).stem
        self._processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(self._processor)))
        self.is_fallback = np.logical_or(
            self._processor.is_byte(ids), self._processor.is_unknown(ids)
        )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(
            self._processor.encode(list(words), num_threads=1), pa.list_(pa.int32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class ByteLevelVocabulary:
    """A vocabulary from a ``.tiktoken`` rank file. Tokens with invalid UTF-8 count as fallbacks."""

    def __init__(self, path: str):
        self.name = Path(path).stem
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self.is_fallback = np.zeros(len(self._lengths), bool)
        for token, rank in self._ranks.items():
            self._lengths[rank] = len(token)
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.name,
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._encoding.encode_ordinary(" ".join(["", *words])), np.int32)
        word_starts = flatten_bytes(pa.array(words, pa.string()))[1] + np.arange(
            len(words) + 1
        )
        return ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_starts)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``.model`` or ``.tiktoken`` file."""
    readers = {".model": SentencePieceVocabulary, ".tiktoken": ByteLevelVocabulary}
    if Path(path).suffix not in readers:
        raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
    return readers[Path(path).suffix](path)
