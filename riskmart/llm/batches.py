"""Helpers for vectorized text processing over Arrow batches.

A batch's texts are stored contiguously in one buffer, and Arrow-style offset arrays mark where
each row's items start and end. Only a batch's distinct words are converted to Python objects.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
CACHE_ENTRIES = 400_000
MAX_CACHED_KEY_LENGTH = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, for use in Python."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text_chunks(
    text: Column | str, func: Callable[..., Sequence], ddl: str, *extra_cols: Column
) -> Column:
    """Build a struct column by applying ``func(texts, *extra_cols)`` to each chunk of rows.

    ``func`` must return one array per field in ``ddl``.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def process_batches(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in stream:
            for chunk in chunk_slices(batch.field(0)):
                columns = zip(func(*batch[chunk].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return process_batches(F.struct(sanitize_text(text), *extra_cols))


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each to bound memory. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_indices = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    offsets = [*np.flatnonzero(np.diff(chunk_indices, prepend=-1)).tolist(), len(texts)]
    return [slice(*pair) for pair in pairwise(offsets)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. Inverse of :func:`text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        data_type or pa.large_string(), len(offsets) - 1, buffers
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array, reinterpreting unsigned hashes as signed longs for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets. Inverse of :func:`to_list_array`."""
    sizes = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), sizes_to_bounds(np.asarray(sizes))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def character_byte_mask(
    data: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to characters satisfying ``predicate``."""
    ascii_table = bytes(bool(predicate(chr(code))) for code in range(128)) + bytes(128)
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    if len(non_ascii_indices):
        non_ascii_bytes = data[non_ascii_indices]
        offsets = np.append(
            np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_indices)
        )
        characters = to_string_array(non_ascii_bytes, offsets).dictionary_encode()
        is_match = np.array(
            [predicate(char) for char in characters.dictionary.to_pylist()], bool
        )
        mask[non_ascii_indices] = np.repeat(
            is_match[characters.indices.to_numpy()], np.diff(offsets)
        )
    return mask


def is_not_space(character: str) -> bool:
    """Return whether a character is anything other than ASCII whitespace."""
    return character not in " \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as ``codes`` into ``vocabulary`` and byte offsets into ``data``."""

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_char: Callable[[str], bool] = is_not_space
    ) -> "Words":
        """Tokenize texts into maximal runs of characters satisfying ``is_word_char``."""
        data, offsets = text_bytes(texts)
        word_mask = character_byte_mask(data, is_word_char)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        vocabulary, codes = distinct(
            to_string_array(data[word_mask], sizes_to_bounds(stops - starts))
        )
        return cls(
            vocabulary,
            codes,
            np.searchsorted(starts, offsets),
            data,
            starts,
            stops,
            offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def distinct(strings: pa.Array) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each string's index in them."""
    encoded = strings.dictionary_encode()
    values = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return values, encoded.indices.to_numpy().astype(np.intp)


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64, len(strings)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on all 64 input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of equal shape element-wise into an order-dependent hash."""
    combined = np.full(columns[0].shape, len(columns), np.uint64)
    for column in columns:
        combined *= _HASH_MULTIPLIER
        combined += column
    return mix_bits(combined)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(n, hashes.dtype)])
    return combine_hashes([padded[shift : shift + len(hashes)] for shift in range(n)])


def get_or_compute(
    cache: dict, keys: Sequence[str], compute: Callable[[list[str]], list]
) -> list:
    """Look up keys in a worker's cache, computing misses in one batch. A full cache is cleared."""
    results = list(map(cache.get, keys))
    miss_indices = [index for index, value in enumerate(results) if value is None]
    if len(cache) + len(miss_indices) > CACHE_ENTRIES:
        cache.clear()
    if miss_indices:
        missing_keys = [keys[index] for index in miss_indices]
        for index, key, value in zip(
            miss_indices, missing_keys, compute(missing_keys), strict=True
        ):
            results[index] = value
            if len(key) <= MAX_CACHED_KEY_LENGTH:
                cache[key] = value
    return results
