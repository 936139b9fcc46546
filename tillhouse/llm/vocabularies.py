"""Encoding with published vocabularies. Each Python worker loads a file once and keeps it."""

import base64
import os
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.arrays import list_array, list_lengths, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The published split pattern of the byte-level vocabularies, in its form without backtracking.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

_LONG_WHITESPACE_LENGTH = 100_000
_WHITESPACE_RUN = regex.compile(r"\p{White_Space}{64,}")
_SPACING_PROBE = "  One, two\n\n  it's 3.5\t(été) x \r\n"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary, which must be the same on every executor."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class ByteEncoder:
    """A byte-level BPE from a file of ranks. Its tokens cover a text's bytes without gaps."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self._encoding = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        # The pattern runs out of stack inside a huge blank, but not at the end of its input. It
        # ends a token before a blank's last character anyway, so a cut there changes no id.
        blanks = (
            _WHITESPACE_RUN.finditer(text)
            if len(text) > _LONG_WHITESPACE_LENGTH
            else ()
        )
        cuts = [
            b.end() - 1
            for b in blanks
            if len(b[0]) > _LONG_WHITESPACE_LENGTH and b.end() < len(text)
        ]
        parts = (text[start:end] for start, end in pairwise([0, *cuts, len(text)]))
        return np.concatenate([self._encoding.encode_to_numpy(part) for part in parts])


class TextEncoder:
    """A ``tokenizers`` vocabulary, applied to many texts at a time without special tokens.

    If the vocabulary drops white space, a text's ids are those of its words, and most words have
    been seen before. Up to ``remembered_words`` of them are then looked up instead of encoded.
    """

    def __init__(self, path: str, remembered_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        apart = [token for word in _SPACING_PROBE.split() for token in self._ids(word)]
        self._by_word = apart == self._ids(_SPACING_PROBE)
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._ids_of_words(words.flatten())
        ends = ids.offsets.to_numpy()[lengths_to_offsets(list_lengths(words))]
        return list_array(ids.flatten(), np.diff(ends))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        coded = words.dictionary_encode()
        # The remembered words are looked up among these, so that only the smaller set is hashed.
        code = pc.index_in(self._words, coded.dictionary).fill_null(-1).to_numpy()
        row = np.full(len(coded.dictionary), -1)
        row[code[code >= 0]] = np.flatnonzero(code >= 0)
        new = coded.dictionary.filter(row < 0)
        row[row < 0] = len(self._words) + np.arange(len(new))

        new_ids = map(self._encode_words, batched(new.to_pylist(), 1000))
        ids = pa.concat_arrays([self._word_ids, *new_ids])
        if len(ids) <= self._remembered_words:
            self._words, self._word_ids = pa.concat_arrays([self._words, new]), ids
        return ids.take(row).take(coded.indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return list_array(np.array(encoded.ids, np.uint32), lengths)


@cache
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


@cache
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)
