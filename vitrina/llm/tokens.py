"""Counting and encoding tokens with a byte-level BPE vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
import re
from itertools import cycle
from pathlib import Path

import tiktoken
from pyspark.sql import Column

from vitrina.llm.tasks import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# GPT-2 style pre-tokenization pattern, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# _SPLIT_PATTERN overflows the regex stack on very long whitespace runs. The pattern below matches
# the piece it would produce: the whole run at the end of a text, else all but the last character.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_THRESHOLD = 50_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_WHITESPACE_THRESHOLD},}})(?={_SPACE}|\Z)"
)
_NO_SPLIT_PATTERN = "(?s).+"


class Tokenizer:
    """A BPE tokenizer pickled with its vocabulary, so executors do not need the vocabulary file.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a vocabulary, or set TOKENIZER_DIR")
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._ranks = vocab_path.read_bytes()
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self.end_of_text = len(self._ranks.splitlines())

    def __getstate__(self) -> dict:
        return {**vars(self), "_encodings": {}}

    def encode(self, text: str) -> list[int]:
        tokens = []
        segments = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_THRESHOLD
            else [text]
        )
        for segment, pattern in zip(
            segments, cycle([_SPLIT_PATTERN, _NO_SPLIT_PATTERN])
        ):
            tokens += self._encoding(pattern).encode_ordinary(segment)
        return tokens

    def ids(self, text: Column) -> Column:
        """Return the token ids of ``text`` plus the end-of-text token. Null is treated as empty."""
        return map_texts(
            text,
            lambda texts: [
                [*self.encode(doc), self.end_of_text] for doc in texts.to_pylist()
            ],
            "array<int>",
        )

    def length(self, text: Column) -> Column:
        """Return the length of ``ids(text)`` without sending the tokens back to Spark."""
        return map_texts(
            text,
            lambda texts: [len(self.encode(doc)) + 1 for doc in texts.to_pylist()],
            "bigint",
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            lines = map(bytes.split, self._ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self._encodings[pattern] = tiktoken.Encoding(
                "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]
