"""Convert batches of texts to flat numpy arrays of bytes, code points or words. Null texts are treated as empty.

Each array comes with `bounds` offsets: the items of text i are in the slice bounds[i]:bounds[i + 1].
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobstrata.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their bounds."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their bounds."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, texts)))


def to_strings(texts: pa.Array) -> list[str]:
    """Convert the texts to Python strings."""
    return texts.fill_null("").to_pylist()


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of `data` delimited by `bounds`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, each occurrence's index into them, and the bounds."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(words.value_lengths().fill_null(0).to_numpy()),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of `width` items. A non-empty text with fewer items yields one shorter n-gram."""
    lengths = np.diff(bounds)
    padded = np.insert(hashes, np.repeat(bounds[1:], width), 0)
    combined = padded.copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-step] += padded[step:]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    valid = np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, lengths + width - counts]).ravel(),
    )
    return mix64(combined[valid]), lengths_to_offsets(counts)
