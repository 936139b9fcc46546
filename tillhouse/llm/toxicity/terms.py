"""Word and prefix matching, and selection of terms that indicate toxicity.

A *term* matches every word it is a prefix of. Words carry a trailing space, so ``"scum "`` is an
exact match and ``"idiot"`` matches all its forms. A term's *rate* is its hits per 100 words,
smoothed by adding 100 to the word count, so that neither one hit in a short text nor a few in a long
one carry much weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.runtime import Columns, map_batches

STEM_LENGTHS = range(3, 9)

_RATES_SCHEMA = "term string, toxic double, clean double"
_ASCII_WORD_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Hits:
    """Ordered term matches, each with a ``text`` index, ``term`` index and position (``place``)."""

    texts: int
    text: np.ndarray
    term: np.ndarray
    place: np.ndarray

    def where(self, selection: np.ndarray) -> Self:
        return type(self)(
            self.texts,
            self.text[selection],
            self.term[selection],
            self.place[selection],
        )

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)

    def per_text_and_term(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs, counts = np.unique(self.text << 32 | self.term, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def burst(self, min_hits: int, words: int) -> np.ndarray:
        """Return whether each text has at least ``min_hits`` hits in a window of size ``words``."""
        last = np.arange(min_hits - 1, len(self.text))
        first = last - min_hits + 1
        in_window = self.place[last] - self.place[first] < words
        return (
            self.where(
                last[in_window & (self.text[first] == self.text[last])]
            ).per_text()
            > 0
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, each with a ``text`` index and a ``code`` into ``distinct``."""

    distinct: pa.Array
    code: np.ndarray
    text: np.ndarray
    rate_of_hit: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = arrays.byte_view(
            pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
        )
        normalized = arrays.binary_array(_ASCII_WORD_TABLE[data], offsets).view(
            pa.string()
        )
        words, counts = arrays.split_lowercase_words(normalized)
        encoded = words.dictionary_encode()
        vocabulary = pc.binary_join_element_wise(encoded.dictionary, " ", "")
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            arrays.parent_indices(counts),
            100 / (counts + 100),
        )

    def hits(self, terms: Sequence[str]) -> Hits:
        """Match words against ``terms``, keeping the longest prefix match for each word."""
        term_array = pa.array(terms, pa.string())
        term_idx = np.full(len(self.distinct), -1)
        word_idx = np.arange(len(self.distinct))
        words = self.distinct
        for length in sorted({len(term) for term in terms}):
            prefixes = pc.utf8_slice_codeunits(words, 0, length)
            match_idx = pc.index_in(prefixes, term_array).fill_null(-1).to_numpy()
            term_idx[word_idx[match_idx >= 0]] = match_idx[match_idx >= 0]
            is_candidate = pc.is_in(
                prefixes, pc.utf8_slice_codeunits(term_array, 0, length)
            )
            word_idx = word_idx[is_candidate.to_numpy(zero_copy_only=False)]
            words = words.filter(is_candidate)
        positions = np.flatnonzero(term_idx[self.code] >= 0)
        return Hits(
            len(self.rate_of_hit),
            self.text[positions],
            term_idx[self.code[positions]],
            positions,
        )


def select_discriminative_terms(
    texts: DataFrame, max_terms: int, clean_cost: float = 1.25
) -> list[str]:
    """Select terms concentrated in toxic texts, given each ``text`` and its ``toxic`` probability.

    A term's score is its rate in toxic texts minus ``clean_cost`` times its rate in clean texts,
    smoothed by assuming one extra clean text. A stem replaces the longer terms that start with it
    if its score exceeds their combined score.
    """
    score = F.round(F.sum("toxic") - clean_cost * (F.sum("clean") + 1), 6).alias(
        "worth"
    )
    top_terms = (
        map_batches(texts.select("text", "toxic"), _sum_rates, _RATES_SCHEMA)
        .groupBy("term")
        .agg(score)
        .where(F.col("worth") > 0)
        .orderBy(F.desc("worth"), "term")
        .limit(max_terms)
    )
    selected = {}
    for term, term_score in sorted(top_terms.collect(), key=lambda row: -len(row.term)):
        longer_terms = [other for other in selected if other.startswith(term)]
        if term_score > sum(selected[other] for other in longer_terms):
            selected[term] = term_score
            for other in longer_terms:
                del selected[other]
    return sorted(selected)


def _sum_rates(batch: pa.RecordBatch) -> Columns:
    """Sum each term's toxic and clean rates, capping each text's contribution at 1."""
    tokenized = TokenizedTexts.of(batch["text"])
    lengths = pc.utf8_length(tokenized.distinct)
    stems = (
        pc.if_else(
            pc.greater(lengths, n),
            pc.utf8_slice_codeunits(tokenized.distinct, 0, n),
            None,
        )
        for n in STEM_LENGTHS
    )
    encoded = pa.concat_arrays([tokenized.distinct, *stems]).dictionary_encode()
    term_idx = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, tokenized.code]
    )
    pairs, counts = np.unique(
        (tokenized.text << 32 | term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx = pairs >> 32
    term_idx = pairs & 0xFFFFFFFF
    rate = np.minimum(counts * tokenized.rate_of_hit[text_idx], 1)
    toxic_prob = batch["toxic"].to_numpy()[text_idx]
    return {
        "term": encoded.dictionary,
        "toxic": np.bincount(term_idx, rate * toxic_prob),
        "clean": np.bincount(term_idx, rate * (1 - toxic_prob)),
    }
