"""A BPE tokenizer wrapper that packs tokens as little-endian unsigned 32-bit ids."""

from __future__ import annotations

import os
import re
import struct
from copy import copy
from itertools import filterfalse, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
ID_BYTES = 4

# Boundaries that no token spans: any whitespace if the tokenizer drops it, otherwise a space
# that starts a word.
_ANY_SPACE = re.compile(rb"(?=\s)")
_SPACE_BEFORE_WORD = re.compile(rb"(?= [0-9A-Za-z])")
# Size limit of the word token cache, and the estimated overhead per entry.
_MEMORY_BYTES, _ENTRY_BYTES = 96 << 20, 128
_WORDS_PER_CALL = 4096


class Vocabulary:
    """An end-of-word or byte-level BPE tokenizer that is serialised with Spark tasks.

    ``path`` is a tokenizers library file and defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = file.read_bytes()
        self._memory = SimpleNamespace(value={})
        self._drops_spaces = not self._words.tokens_of([b" \t\n\v\f\r"])

    def __getstate__(self) -> dict:
        cache = (
            self._memory
            if isinstance(self._memory, Broadcast)
            else SimpleNamespace(value={})
        )
        return {**vars(self), "_memory": cache}

    def kept_between_tasks(self, spark: SparkSession) -> Vocabulary:
        """Return a copy that loads once per Python worker and keeps its word cache across tasks."""
        vocabulary = copy(self)
        vocabulary._memory = spark.sparkContext.broadcast({})
        return vocabulary

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 ``text`` as packed tokens without adding special tokens."""
        words = text.split() if self._drops_spaces else _SPACE_BEFORE_WORD.split(text)
        return self._words.tokens_of(words)

    def word_edge(self, text: bytes, start: int, end: int) -> int:
        """Return the first offset from ``start`` that no token can span, or ``end`` if none."""
        match = (_ANY_SPACE if self._drops_spaces else _SPACE_BEFORE_WORD).search(
            text, start, end
        )
        return match.start() if match else end

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Decode each row of packed ``tokens``, keeping special tokens and skipping unknown ids."""
        ids = unpack_tokens(tokens)
        tokenizer = self._words.tokenizer
        token_strings = self._words.spellings
        if tokenizer.decoder is None and np.all(
            ids.values.to_numpy() < len(token_strings)
        ):
            token_lists = pa.LargeListArray.from_arrays(
                ids.offsets, token_strings.take(ids.values)
            )
            return pc.binary_join(token_lists, " ")
        texts = (
            tokenizer.decode(row.as_py(), skip_special_tokens=False) for row in ids
        )
        return pa.array(texts, pa.string())

    @property
    def _words(self) -> _WordTokenCache:
        if not self._memory.value:
            self._memory.value["words"] = _WordTokenCache(self._definition)
        return self._memory.value["words"]


def unpack_tokens(tokens: pa.Array) -> pa.LargeListArray:
    """Unpack each row of tokens into a list of ids; null gives an empty list."""
    rows = tokens.fill_null(b"").to_pylist()
    offsets = np.cumsum([0, *map(len, rows)]) // ID_BYTES
    return pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<u4"))


class _WordTokenCache:
    """A cache of packed tokens per word, cleared when it exceeds its size limit."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = range(self.tokenizer.get_vocab_size())
        self.spellings = pa.array(map(self.tokenizer.id_to_token, ids), pa.string())
        suffix = self.tokenizer.model.end_of_word_suffix
        self._ends_word = (
            np.array(pc.ends_with(self.spellings, suffix)) if suffix else None
        )
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def tokens_of(self, words: list[bytes]) -> bytes:
        encoded_batches = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            if self._n_bytes > _MEMORY_BYTES:
                self._known, self._n_bytes = {}, 0
            if cache_misses := list(set(filterfalse(self._known.__contains__, batch))):
                self._learn(cache_misses)
            encoded_batches.append(b"".join(map(self._known.__getitem__, batch)))
        return b"".join(encoded_batches)

    def _learn(self, words: list[bytes]) -> None:
        texts = list(map(bytes.decode, words))
        encoded = self._in_one_go(list(filter(str.isalpha, texts)))
        remaining = list(filterfalse(encoded.__contains__, texts))
        encodings = self.tokenizer.encode_batch_fast(
            remaining, add_special_tokens=False
        )
        encoded.update(
            zip(
                remaining, (struct.pack(f"<{len(enc)}I", *enc.ids) for enc in encodings)
            )
        )
        self._known.update(zip(words, map(encoded.__getitem__, texts)))
        self._n_bytes += sum(
            map(len, [*words, *encoded.values()])
        ) + _ENTRY_BYTES * len(words)

    def _in_one_go(self, words: list[str]) -> dict[str, bytes]:
        """Encode ``words`` as a single string and split the result on end-of-word tokens.

        Returns an empty dict unless there is exactly one end-of-word token per word.
        """
        if self._ends_word is None:
            return {}
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ID_BYTES
        tokens = ids.tobytes()
        if len(end_offsets) != len(words):
            return {}
        return dict(
            zip(words, (tokens[a:b] for a, b in pairwise([0, *end_offsets.tolist()])))
        )
