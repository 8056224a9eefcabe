"""Compute exact token counts using a two-tier lookup within each task.

A text's token count is the sum over its pre-tokens. Token counts for frequent pre-tokens are
broadcast in a compact hash table. The rest are encoded locally and cached on the worker, so
pre-tokens are never shuffled. The table's contents affect only performance, not the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskmart.llm import batches
from riskmart.llm.frames import limit_arrow_batch_size
from riskmart.llm.pretokens import Pieces, SharedTokenizer

_PREVIEW_TASKS = 4

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class LengthTable:
    """Token counts keyed by 64-bit hash, at nine bytes per slot. Length 0 marks an empty slot."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        """Build a table from entries in descending frequency order, keeping the first on collision."""
        size = 1 << (4 * len(hashes)).bit_length()
        table = cls(np.zeros(size, np.uint64), np.zeros(size, np.uint8))
        valid_indices = np.flatnonzero(lengths <= np.iinfo(np.uint8).max)
        slots, first = np.unique(table._slots(hashes[valid_indices]), return_index=True)
        table.hashes[slots], table.lengths[slots] = (
            hashes[valid_indices[first]],
            lengths[valid_indices[first]],
        )
        return table

    def get(self, pretokens: list[str]) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        hashes = batches.hash_strings(pretokens)
        slots = self._slots(hashes)
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], 0).astype(
            np.int64
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.hashes) - 1)).astype(np.intp)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    output_col: str = "counts",
    table_entries: int = 200_000,
    sample_size: int = 10_000,
) -> DataFrame:
    """Add (or replace) the struct column ``output_col`` with ``n_bytes`` and ``n_tokens`` of ``text``.

    Counts match encoding the full text without truncation, padding or BOS/EOS tokens, using
    tokenizers for a ``.json`` file or sentencepiece for a ``.model`` file. Special tokens within a
    text follow that library's behaviour. Both counts are 0 for null or empty text. Rows are counted
    independently, other columns are preserved, and empty input produces empty output.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a random
    sample of about ``sample_size`` texts. Tokenizers other than byte-level BPE encode full texts
    instead, because their pre-tokens can't be determined without running the tokenizer.
    """
    limit_arrow_batch_size(docs.sparkSession)
    if tokenizer_path.endswith(".model"):
        token_counter = _make_sentencepiece_counter(
            docs, Path(tokenizer_path).read_bytes()
        )
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        shared_tokenizer = SharedTokenizer.of(docs.sparkSession, tokenizer)
        if _is_plain_byte_level(tokenizer):
            special_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            table = _build_length_table(
                docs, shared_tokenizer, special_tokens, table_entries, sample_size
            )
            token_counter = _make_lookup_counter(
                docs, shared_tokenizer, special_tokens, table
            )
        else:
            token_counter = _make_full_text_counter(shared_tokenizer)

    def count_bytes_and_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return pc.binary_length(texts).to_numpy(), token_counter(texts)

    return docs.withColumn(
        output_col,
        batches.map_text_chunks(
            "text", count_bytes_and_tokens, "n_bytes long, n_tokens long"
        ),
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether text is split only by the byte-level regex and exact special-token matches."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    options = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and all(pre_tokenizer.get(name) == value for name, value in expected.items())
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


def _build_length_table(
    docs: DataFrame,
    shared_tokenizer: SharedTokenizer,
    special_tokens: list[str],
    max_entries: int,
    sample_size: int,
) -> LengthTable:
    """Build the table by merging the top ``max_entries`` pre-tokens from each sample partition."""

    def count_top_pretokens(
        stream: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in stream:
            for rows in batches.chunk_slices(batch["text"]):
                pretokens = Pieces.of(batch["text"][rows], special_tokens)
                counts = np.bincount(pretokens.codes).tolist()
                frequencies.update(dict(zip(pretokens.vocabulary, counts, strict=True)))
                if len(frequencies) > 2 * max_entries:
                    frequencies = Counter(dict(frequencies.most_common(max_entries)))
        top_pretokens = [
            pretoken for pretoken, n in frequencies.most_common(max_entries) if n > 1
        ]
        yield pa.record_batch(
            {
                "hash": batches.hash_strings(top_pretokens).view(np.int64),
                "length": shared_tokenizer.encode(top_pretokens)[1],
                "n": np.array(
                    [frequencies[pretoken] for pretoken in top_pretokens], np.int64
                ),
            }
        )

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select(batches.sanitize_text("text").alias("text")).sample(
        fraction, seed=0
    )
    partial_counts = texts.repartition(_PREVIEW_TASKS).mapInArrow(
        count_top_pretokens, "hash long, length long, n long"
    )
    total_counts = (
        partial_counts.toArrow().group_by(["hash", "length"]).aggregate([("n", "sum")])
    )
    top_entries = total_counts.sort_by([("n_sum", "descending")])[:max_entries]
    hashes = top_entries["hash"].to_numpy().view(np.uint64)
    return LengthTable.of(hashes, top_entries["length"].to_numpy())


def _make_lookup_counter(
    docs: DataFrame,
    shared_tokenizer: SharedTokenizer,
    special_tokens: list[str],
    table: LengthTable,
) -> TokenCounter:
    broadcast_table = docs.sparkSession.sparkContext.broadcast(vars(table))

    def compute_lengths(pretokens: list[str]) -> list[int]:
        return shared_tokenizer.encode(pretokens)[1].tolist()

    def count(texts: pa.Array) -> np.ndarray:
        pretokens = Pieces.of(texts, special_tokens)
        lengths = LengthTable(**broadcast_table.value).get(pretokens.vocabulary)
        missing_indices = np.flatnonzero(lengths == 0)
        missing_pretokens = [pretokens.vocabulary[i] for i in missing_indices.tolist()]
        lengths[missing_indices] = batches.get_or_compute(
            shared_tokenizer.cache, missing_pretokens, compute_lengths
        )
        return np.diff(
            batches.sizes_to_bounds(lengths[pretokens.codes])[pretokens.bounds]
        )

    return count


def _make_full_text_counter(shared_tokenizer: SharedTokenizer) -> TokenCounter:
    def count(texts: pa.Array) -> np.ndarray:
        encode = shared_tokenizer.load().encode
        return np.array(
            [len(encode(text, add_special_tokens=False)) for text in texts.to_pylist()]
        )

    return count


def _make_sentencepiece_counter(docs: DataFrame, model: bytes) -> TokenCounter:
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"model": model})

    def count(texts: pa.Array) -> np.ndarray:
        state = broadcast_state.value
        if "loaded" not in state:
            state["loaded"] = sentencepiece.SentencePieceProcessor(
                model_proto=state["model"]
            )
        return np.array(
            [len(state["loaded"].encode(text)) for text in texts.to_pylist()]
        )

    return count
