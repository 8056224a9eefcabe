"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

The library works on characters, so each of the 256 byte values maps to a printable character. A
token is any byte sequence and may contain a partial character. Decoding therefore maps tokens back
to bytes and concatenates them before decoding as UTF-8. Neither operation requires a shuffle.
"""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from riskmart.llm import batches
from riskmart.llm.frames import limit_arrow_batch_size
from riskmart.llm.pretokens import Pieces, SharedTokenizer

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def byte_characters() -> list[str]:
    """Return the byte-to-character lookup table.

    Visible Latin-1 bytes map to themselves, and the rest to consecutive code points from U+0100.
    """
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def load_ranks(path: str) -> Tokenizer:
    """Load a tokenizer from a tiktoken rank file, with one base64 token and its rank per line.

    Rank-based BPE merges any adjacent pair that forms a token, lowest rank first. Every split of a
    token into two other tokens therefore becomes a merge rule, ordered by the token's rank. Texts
    are pre-tokenized with the library's byte-level pattern, and there are no special tokens.
    """
    byte_to_char = byte_characters()
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    if not ranks.keys() >= set(byte_to_char):
        raise ValueError(f"{path} doesn't have a token for every byte")
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with an extra final entry for unknown ids."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_characters())}
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    return pa.array(
        (
            id_to_token[token_id].translate(char_to_byte).encode("latin-1")
            if token_id in id_to_token
            else _REPLACEMENT_BYTES
        )
        for token_id in range(max(id_to_token) + 2)
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_col: str = "tokens",
    offsets: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with the token ``ids`` of the full ``text``.

    ``tokenizer`` comes from :func:`load_ranks`. With ``offsets``, token ``i`` spans the characters
    ``[starts[i], stops[i])``; a character split across tokens is included in each of their spans.
    With ``verify``, the same worker decodes the ids, and ``round_trips`` reports whether the result
    matches the text. Null or empty text produces no tokens. Rows are encoded independently,
    including duplicates. Other columns are preserved, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    shared_tokenizer = SharedTokenizer.of(docs.sparkSession, tokenizer)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))

    def encode_pretokens(pretokens: list[str]) -> list[bytes]:
        ids, counts = shared_tokenizer.encode(pretokens)
        id_bytes = ids.tobytes()
        byte_offsets = batches.sizes_to_bounds(counts * ids.itemsize).tolist()
        return [id_bytes[start:stop] for start, stop in pairwise(byte_offsets)]

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        pretokens = Pieces.of(texts)
        packed_ids = batches.get_or_compute(
            shared_tokenizer.cache, pretokens.vocabulary, encode_pretokens
        )
        id_bytes, row_offsets = _gather_bytes(
            pa.array(packed_ids, pa.large_binary()), pretokens.codes, pretokens.bounds
        )
        ids = id_bytes.view(np.int32)
        row_offsets = row_offsets // ids.itemsize
        fields = [batches.to_list_array(ids, row_offsets)]
        if offsets:
            sizes = pc.binary_length(broadcast_table.value).to_numpy().take(ids)
            fields += [
                batches.to_list_array(positions, row_offsets)
                for positions in _character_offsets(texts, sizes, row_offsets)
            ]
        if verify:
            fields.append(
                pc.equal(
                    _decode_ids(broadcast_table.value, fields[0]),
                    texts.cast(pa.binary()),
                )
            )
        return fields

    ddl = "ids array<int>" + offsets * ", starts array<int>, stops array<int>"
    result = batches.map_text_chunks(
        "text", encode_chunk, ddl + verify * ", round_trips boolean"
    )
    return docs.withColumn(output_col, result)


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "tokens.ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace the struct column ``output_col`` with the decoded ``bytes`` and ``text``.

    A complete encoding decodes to its exact original text. If the ids start or end mid-character,
    ``bytes`` keeps the fragment for later concatenation, while ``text`` has U+FFFD in its place.
    A null or unknown id decodes to U+FFFD in both fields, and a null array is treated as empty.
    """
    limit_arrow_batch_size(df.sparkSession)
    broadcast_table = df.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))

    @F.arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(broadcast_table.value, id_lists)

    decoded = F.col(output_col)
    result = F.struct(
        decoded.alias("bytes"),
        batches.sanitize_text(decoded.cast("string")).alias("text"),
    )
    return df.withColumn(output_col, to_bytes(ids_col)).withColumn(output_col, result)


def _decode_ids(table: pa.Array, id_lists: pa.Array) -> pa.Array:
    (ids, row_offsets), unknown_id = (
        batches.flatten_list_array(id_lists),
        len(table) - 1,
    )
    ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
    return batches.to_string_array(
        *_gather_bytes(table, ids, row_offsets), pa.large_binary()
    ).cast(pa.binary())


def _gather_bytes(
    table: pa.Array, codes: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Look up codes in ``table`` and return the concatenated bytes and per-row byte offsets."""
    data, item_offsets = batches.text_bytes(table.take(codes))
    return data, item_offsets[row_offsets]


def _character_offsets(
    texts: pa.Array, sizes: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert consecutive tokens' byte ``sizes`` to start and end character offsets per text."""
    data, _ = batches.text_bytes(texts)
    cumulative_chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    text_starts = batches.sizes_to_bounds(pc.utf8_length(texts).to_numpy())[:-1].astype(
        np.int32
    )
    text_starts = np.repeat(text_starts, np.diff(row_offsets))
    byte_offsets = batches.sizes_to_bounds(sizes)
    return (
        cumulative_chars[byte_offsets[:-1]] - text_starts - 1,
        cumulative_chars[byte_offsets[1:] - 1] - text_starts,
    )
