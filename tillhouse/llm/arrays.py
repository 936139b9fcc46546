"""Small numpy and Arrow helpers for the work inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator's mixing function.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_STRING_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of adjoining ranges starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each number of ``ranges``, the index of its range."""
    return np.repeat(np.arange(len(lengths)), lengths)


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values end to end, and their offsets, without a copy."""
    _, offsets, data = strings.buffers()
    wide = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """At every position, and ``beyond`` more, the next eight bytes as a little-endian number."""
    padded = np.concatenate((data, np.zeros(beyond + 8, np.uint8)))
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Short ones are hashed together, eight bytes at a time."""
    data, offsets = byte_view(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    chunks = uint64_windows(data)
    hashes = mix64(lengths.astype(np.uint64))
    for done in range(0, _MAX_SHORT_STRING_BYTES, 8):
        at = np.flatnonzero(lengths > done)
        chunk = (
            chunks[starts[at] + done]
            & _LOW_BYTE_MASKS[np.minimum(lengths[at] - done, 8)]
        )
        hashes[at] = mix64(hashes[at] ^ chunk)
    for at in np.flatnonzero(lengths > _MAX_SHORT_STRING_BYTES):
        hashes[at] = xxh3_64_intdigest(data[offsets[at] : offsets[at + 1]])
    return hashes


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What stands between white space in all texts, in lower case, and how many each text has."""
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    words = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), list_lengths(words)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all texts' word shingles, and the offsets between the texts."""
    words, counts = split_lowercase_words(texts)
    slots = lengths_to_offsets(
        np.maximum(counts, width)
    )  # Short texts are filled up with zeros.
    hashes = np.zeros(slots[-1], np.uint64)
    hashes[expand_ranges(slots[:-1], counts)] = hash_strings(words)
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    starts = len(hashes) - width + 1
    rolled = sum(
        hashes[shift : shift + starts] * factor for shift, factor in enumerate(factors)
    )
    per_text = np.diff(slots) - width + 1
    return mix64(rolled[expand_ranges(slots[:-1], per_text)]), lengths_to_offsets(
        per_text
    )
