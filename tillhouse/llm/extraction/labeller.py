"""Main-text extraction with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks. Each block is encoded from its tag path, hashed words and a few
shape features, and a bidirectional LSTM classifies it using the whole page as context.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html import escape
from itertools import accumulate, batched, chain, compress, pairwise
from math import log1p
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.extraction.blocks import (
    HINT_BIT,
    PATH_BITS,
    TAG_BIT,
    Block,
    parse_leaf_blocks,
)
from tillhouse.llm.extraction.layouts import LayoutGenerator, Part
from tillhouse.llm.extraction.lstm import BiLSTM
from tillhouse.llm.runtime import bounded_sample, or_empty, ship_package, sliced

# A page's blocks and their labels (True for main text).
Example = tuple[list[Block], list[bool]]

_WORD_BUCKETS = 48
_PATH_BYTES = -(-2 * PATH_BITS // 8)
_LANDMARKS = TAG_BIT["article"] | TAG_BIT["main"]
_BOILERPLATE_MASK = (
    HINT_BIT["comments"] | TAG_BIT["aside"] | TAG_BIT["nav"] | TAG_BIT["footer"]
)
_HTML_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLSTM

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        *,
        max_pages: int = 200,
        max_page_chars: int = 100_000,
        layouts: int = 2500,
        html_col: str = "html",
    ) -> Self:
        """Train without manual labels on at most ``max_pages`` pages of bounded length.

        Sampled pages that use ``<article>`` or ``<main>`` are weakly labelled from their markup.
        Their paragraphs are also reused in synthetic ``layouts``, many without semantic markup.
        """
        html_df = pages.select(or_empty(F.col(html_col)).alias("html"))
        sample = bounded_sample(
            html_df.where(F.length("html") <= max_page_chars), max_pages, "html"
        )
        unique_pages = dict.fromkeys(row.html for row in sample.collect())
        markup_examples = [
            example
            for example in map(labelled_by_markup, unique_pages)
            if any(example[1])
        ]
        paragraphs = [
            escape(block.text)
            for example in markup_examples
            for block in compress(*example)
        ]
        generator = LayoutGenerator(paragraphs)
        synthetic_examples = (
            build_labelled_example(generator.page()) for _ in range(layouts)
        )
        return cls.from_examples(chain(markup_examples, synthetic_examples))

    @classmethod
    def from_examples(cls, examples: Iterable[Example], epochs: int = 5) -> Self:
        """Train on labelled pages, such as manually annotated ones."""
        sequences = []
        for batch in batched((example for example in examples if example[0]), 100):
            pages, labels = zip(*batch)
            split_indices = arrays.lengths_to_offsets(
                [len(blocks) for blocks in pages]
            )[1:-1]
            sequences += zip(
                np.split(build_block_features(pages), split_indices),
                map(np.float32, labels),
            )
        network = BiLSTM(inputs=sequences[0][0].shape[1])
        network.fit(sequences, epochs)
        return cls(network)

    def main_text(self, html: Column) -> Column:
        """Extract the main text from the whole page, one block per line in document order.

        Returns an empty string if there is no main text, including for null or empty pages. Rows
        are processed independently, with no shuffle and no dependency on other columns.
        """
        ship_package(SparkSession.active())

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            text_batches = (
                self.extract(batch.to_pylist())
                for batch in sliced(pages, _HTML_BATCH_SIZE)
            )
            return pa.array(
                [text for batch in text_batches for text in batch], pa.string()
            )

        return main_text(or_empty(html))

    def extract(self, htmls: Sequence[str]) -> list[str]:
        pages = [parse_leaf_blocks(html) for html in htmls]
        if not any(pages):
            return [""] * len(pages)
        lengths = np.array([len(blocks) for blocks in pages])
        predictions = iter(
            self.network.scores(build_block_features(pages), lengths) > 0
        )
        return [
            "\n".join(block.text for block in blocks if next(predictions))
            for blocks in pages
        ]


def labelled_by_markup(html: str) -> Example:
    """Label blocks as main text if they are inside a landmark and not marked as boilerplate."""

    def is_main(block: Block) -> bool:
        is_headline = block.hint == "header" and block.element.tag in ("h1", "h2")
        in_main_content = block.path & _LANDMARKS and not block.path & _BOILERPLATE_MASK
        return bool(in_main_content and (block.hint == "article" or is_headline))

    blocks = parse_leaf_blocks(html)
    return blocks, [is_main(block) for block in blocks]


def build_labelled_example(parts: Sequence[Part]) -> Example:
    """Assemble a page from parts, giving each block the label of the part it starts in."""
    end_offsets = list(accumulate(len(html) for html, _ in parts))
    blocks = parse_leaf_blocks("".join(html for html, _ in parts))
    return blocks, [
        parts[bisect_right(end_offsets, block.offset)][1] for block in blocks
    ]


def build_block_features(pages: Sequence[list[Block]]) -> np.ndarray:
    """Build one feature row per block: path, tag, hint, hashed words, shape and title position."""
    blocks = [block for page in pages for block in page]
    element_bits = (
        TAG_BIT.get(block.element.tag, 0) | HINT_BIT.get(block.hint, 0)
        for block in blocks
    )
    packed = b"".join(
        (bits << PATH_BITS | block.path).to_bytes(_PATH_BYTES)
        for bits, block in zip(element_bits, blocks)
    )
    paths = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(len(blocks), -1)

    words, counts = arrays.split_lowercase_words(
        pa.array([block.text for block in blocks])
    )
    bucket = (arrays.hash_strings(words) % _WORD_BUCKETS).astype(np.int64)
    flat_indices = arrays.parent_indices(counts) * _WORD_BUCKETS + bucket
    term_freqs = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)
    term_freqs = term_freqs / (counts[:, None] + 3)

    shapes = [
        _shape_features(block, next_block)
        for page in pages
        for block, next_block in pairwise([*page, None])
    ]
    title_positions = [
        position for page in pages for position in _title_position_features(page)
    ]
    return np.concatenate(
        (paths, term_freqs, shapes, title_positions), axis=1, dtype=np.float32
    )


def _shape_features(block: Block, next_block: Block | None) -> tuple[float, ...]:
    """Encode length, link density, depth relative to adjacent blocks and nearby non-link text."""
    element = block.element
    parent = element.container or element
    grandparent = parent.container or parent
    levels_down = element.depth - block.shared_depth
    levels_up = element.depth - (next_block.shared_depth if next_block else 0)
    return (
        1,
        log1p(len(block.text)) / 4,
        block.link_share,
        block.hint not in (None, "article"),
        block.text[-1] in ".!?",
        *(
            levels >= threshold
            for levels in (levels_down, levels_up)
            for threshold in (1, 2, 3)
        ),
        *(
            ancestor.prose / (block.page.prose + 1)
            for ancestor in (element, parent, grandparent)
        ),
        log1p(parent.prose) / 6,
    )


def _title_position_features(blocks: list[Block]) -> Iterator[tuple[bool, bool, bool]]:
    """Yield whether each block follows an ``<h1>`` and is inside its grandparent and its parent."""
    title_depth, shared_depth = None, 0
    for block in blocks:
        shared_depth = min(shared_depth, block.shared_depth)
        if block.element.tag == "h1":
            title_depth = shared_depth = block.element.depth
        yield (
            (False,) * 3
            if title_depth is None
            else (
                True,
                title_depth - shared_depth <= 2,
                title_depth - shared_depth <= 1,
            )
        )
