"""Deduplicate passages of any position and length using a sparse word-level suffix array.

The minimiser of a ``min_words`` window is its n-gram of ``seed_words`` words with the smallest
hash. Identical windows have their minimiser at the same offset, so only suffixes that start at a
minimiser are indexed (about one in eighteen). Every repeat of ``min_words`` words is still found.

1. Spark sorts the suffixes by seed, the hash of their first ``seed_words`` words. Most match
   neither neighbour and are dropped, at a cost of only a few integers each.
2. The remaining candidates are joined to their surrounding words and fully sorted. Each is compared
   with its neighbour, and matches are extended in both directions to full windows.
3. The sort is range-partitioned, so a single seed may span many tasks. Matches for the first and
   last seed of each block are resolved across blocks using window fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import batches
from riskmart.llm.batches import Words
from riskmart.llm.frames import (
    DOCUMENT_KEY,
    join_by_document,
    document_key_columns,
    store,
    limit_arrow_batch_size,
)

_SUFFIXES_PER_BATCH = 10_000

_SUFFIX_SCHEMA = (
    "doc long, version long, seed long, position long, ahead binary, behind binary"
)
_MATCH_SCHEMA = "doc long, version long, start long, stop long, is_later boolean, high long, low long"
_RESULT_SCHEMA = (
    "text string, n_words long, repeated_words long, removed_words long, "
    "removed_spans array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 16,
    output_col: str = "deduped",
) -> DataFrame:
    """Add (or replace) the struct column ``output_col`` with the deduplicated ``text``.

    ``repeated_words`` counts the words covered by a ``min_words`` window that occurs more than once
    in the corpus. ``removed_words`` counts those whose window occurred earlier, in the same text or
    in one with a smaller ``doc_id``. ``removed_spans`` lists them as half-open word index ranges
    within ``n_words``. Words are split on any ASCII whitespace and compared by hash.

    All rows are preserved, even if every word is removed. A null text stays null and has no words.
    Rows with a null id sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text are treated as one document: they get the same result and don't count
    as duplicates of each other. Empty input produces empty output.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("a seed has between 1 and min_words words")
    limit_arrow_batch_size(docs.sparkSession)
    suffix_array = _SparseSuffixArray(min_words, seed_words)
    texts = docs.select("doc_id", "text")
    suffixes = (
        join_by_document(
            texts, _find_matching_seeds(texts, suffix_array), "wanted", "inner"
        )
        .select("wanted.*", batches.sanitize_text("text").alias("text"))
        .mapInArrow(suffix_array.fetch_words, _SUFFIX_SCHEMA)
    )
    matches = _sort_deterministically(
        suffixes, "seed", "ahead", *DOCUMENT_KEY, "position"
    ).mapInArrow(suffix_array.extend_matches, _MATCH_SCHEMA)
    joined = join_by_document(
        docs.drop(output_col), _resolve_spans(matches), output_col
    )
    result = batches.map_text_chunks(
        "text", _remove_spans, _RESULT_SCHEMA, F.col(output_col)["spans"]
    )
    text = F.when(F.col("text").isNotNull(), F.col(output_col)["text"])
    return joined.withColumn(output_col, result).withColumn(
        output_col, F.col(output_col).withField("text", text)
    )


@dataclass(frozen=True)
class _SparseSuffixArray:
    """Executor-side suffix array operations. Each window belongs to the suffix at its minimiser."""

    min_words: int
    seed_words: int

    def seeds(self, texts: pa.Array) -> list[pa.Array]:
        """Return the seed hashes of each text's indexed suffixes."""
        words = Words.of(texts)
        positions, seeds, _, _ = self._minimisers(words.hashes(), words.bounds)
        return [batches.to_list_array(seeds, np.searchsorted(positions, words.bounds))]

    def fetch_words(self, stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate suffixes with the following and preceding word hashes of their windows."""
        for chunk in (
            batch[rows]
            for batch in stream
            for rows in batches.chunk_slices(batch["text"])
        ):
            words = Words.of(chunk["text"])
            hashes = words.hashes()
            positions, seeds, starts, stops = self._minimisers(hashes, words.bounds)
            suffix_indices, bounds = batches.flatten_list_array(chunk["suffix_nos"])
            text_indices = batches.parent_indices(bounds)
            hashes32 = hashes.astype(np.uint32)
            n_words = len(hashes)
            candidates = (
                np.searchsorted(positions, words.bounds)[text_indices] + suffix_indices
            )
            for offset in range(0, len(candidates), _SUFFIXES_PER_BATCH):
                batch_slice = slice(offset, offset + _SUFFIXES_PER_BATCH)
                indices, rows = candidates[batch_slice], text_indices[batch_slice]
                yield pa.record_batch(
                    {
                        **{name: chunk[name].take(rows) for name in DOCUMENT_KEY},
                        "seed": seeds[indices].view(np.int64),
                        "position": positions[indices] - words.bounds[rows],
                        "ahead": _pack_hashes(
                            hashes32, positions[indices], stops[indices]
                        ),
                        "behind": _pack_hashes(
                            hashes32[::-1],
                            n_words - positions[indices],
                            n_words - starts[indices],
                        ),
                    }
                )

    def extend_matches(
        self, stream: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans and unresolved windows in each block of the sorted array."""
        for batch in stream:
            locations = np.stack([batch[name] for name in (*DOCUMENT_KEY, "position")])
            block = batch.filter(
                np.append(True, (locations[:, 1:] != locations[:, :-1]).any(axis=0))
            )
            yield from self._extend_block(block)

    def _minimisers(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each suffix's position and seed, and the start and stop of its windows.

        Ties are broken in favour of the leftmost n-gram.
        """
        ngram_hashes = batches.hash_ngrams(hashes, self.seed_words)
        position_mask = np.uint64(2**32 - 1)
        minima = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        ngrams_per_window = self.min_words - self.seed_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = batches.concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - self.min_words + 1, 0)
        )
        positions = (minima[windows] & position_mask).astype(np.int64)
        is_first = np.diff(positions, prepend=-1) != 0
        is_last = np.diff(positions, append=-1) != 0
        return (
            positions[is_first],
            ngram_hashes[positions[is_first]],
            windows[is_first],
            windows[is_last] + self.min_words,
        )

    def _extend_block(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        window_size = self.min_words
        shifts = np.arange(self.min_words - self.seed_words + 1)
        doc, version, seed, position = (
            np.asarray(column) for column in block.columns[:4]
        )
        ahead, n_ahead = _unpack_hashes(block["ahead"], window_size)
        behind, n_behind = _unpack_hashes(block["behind"], shifts[-1])
        matches_previous = (ahead[1:] == ahead[:-1]) & (seed[1:] == seed[:-1])[:, None]
        lcp_lengths = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )

        # Adjacent suffixes share the window starting `shift` words to their left if their longest
        # common prefix (LCP) covers the rest of the window and the preceding words also match.
        has_window = (window_size - n_ahead[:, None] <= shifts) & (
            shifts <= n_behind[:, None]
        )
        later_mask = np.zeros_like(has_window)
        repeated_mask = np.zeros_like(has_window)
        corpus_order = np.lexsort((position, version, doc))
        left_hashes = np.zeros(len(block), np.uint64)
        for shift in shifts:
            if shift:
                left_hashes = batches.combine_hashes(
                    [left_hashes, behind[:, shift - 1]]
                )
            run_ids = np.cumsum(lcp_lengths < window_size - shift, dtype=np.uint64)
            rows = corpus_order[has_window[corpus_order, shift]]
            groups = np.unique_all(
                batches.combine_hashes([left_hashes[rows], run_ids[rows]])
            )
            later_mask[rows, shift] = groups.indices[
                groups.inverse_indices
            ] != np.arange(len(rows))
            repeated_mask[rows, shift] = groups.counts[groups.inverse_indices] > 1

        def build_span_batch(
            rows, max_shift, min_shift, is_later, high, low
        ) -> pa.RecordBatch:
            later_flags = pa.repeat(pa.scalar(is_later, pa.bool_()), len(rows))
            start = position[rows] - max_shift
            stop = position[rows] - min_shift + window_size
            columns = [doc[rows], version[rows], start, stop, later_flags, high, low]
            return pa.record_batch(
                columns, [*DOCUMENT_KEY, "start", "stop", "is_later", "high", "low"]
            )

        # All windows of a suffix overlap at its seed, so any subset merges into a single span.
        for windows, is_later in (
            (later_mask, True),
            (repeated_mask & ~later_mask, False),
        ):
            rows = np.flatnonzero(windows.any(axis=1))
            max_shift = shifts[-1] - windows[rows, ::-1].argmax(axis=1)
            min_shift = windows[rows].argmax(axis=1)
            yield build_span_batch(
                rows, max_shift, min_shift, is_later, doc[rows], version[rows]
            )

        rows, shift = np.nonzero(
            has_window & ~later_mask & np.isin(seed, seed[[0, -1]])[:, None]
        )
        windows = sliding_window_view(
            np.hstack([behind[:, ::-1], ahead]), window_size, axis=1
        )
        fingerprints = batches.combine_hashes(windows[rows, shifts[-1] - shift].T).view(
            np.int64
        )
        yield build_span_batch(rows, shift, shift, None, seed[rows], fingerprints)


def _sort_deterministically(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort by a total order, so a retried task sees the same blocks."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _find_matching_seeds(
    texts: DataFrame, suffix_array: _SparseSuffixArray
) -> DataFrame:
    """Return, per document, the indices of suffixes that may share a seed with another suffix."""
    seeds = batches.map_text_chunks("text", suffix_array.seeds, "seeds array<long>")[
        "seeds"
    ]
    exploded_seeds = store(
        texts.select(*document_key_columns(texts), seeds.alias("seeds"))
    ).select(*DOCUMENT_KEY, F.posexplode("seeds").alias("suffix_no", "seed"))
    return (
        _sort_deterministically(exploded_seeds, "seed", *DOCUMENT_KEY, "suffix_no")
        .mapInArrow(_filter_adjacent_matches, exploded_seeds.schema)
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("suffix_no").alias("suffix_nos"))
    )


def _filter_adjacent_matches(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep rows that have the same seed as an adjacent row.

    The first and last rows of a batch are always kept, since they may match a row in another batch.
    """
    for batch in stream:
        seeds = np.asarray(batch["seed"])
        same_seed = np.concatenate([[True], seeds[1:] == seeds[:-1], [True]])
        yield batch.filter(same_seed[1:] | same_seed[:-1])


def _resolve_spans(matches: DataFrame) -> DataFrame:
    """Resolve duplicate windows across blocks and collect the spans for each document.

    Unresolved windows are partitioned by their fingerprint in ``high, low``, with at most one per
    block. Resolved spans hold their document key in those columns and pass through unchanged.
    """
    location = "struct(doc, version, start)"
    over_clause = "OVER (PARTITION BY high, low)"
    first = f"min({location}) {over_clause}"
    last = f"max({location}) {over_clause}"
    return (
        matches.selectExpr(
            *DOCUMENT_KEY,
            f"struct(start, stop, coalesce(is_later, {location} > {first}) AS is_later) AS span",
            f"is_later IS NOT NULL OR {first} < {last} AS is_repeated",
        )
        .filter("is_repeated")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Merge each text's spans and remove later occurrences along with their trailing whitespace."""
    words = Words.of(texts)
    text_indices = batches.parent_indices(words.bounds)
    text_bounds = words.text_bounds
    start, stop, is_later = map(np.asarray, spans.flatten().flatten())
    word_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0)
    )

    def mark_covered_words(span_mask: np.ndarray) -> np.ndarray:
        start_counts, stop_counts = (
            np.bincount(
                (word_offsets + endpoint)[span_mask], minlength=len(text_indices) + 1
            )
            for endpoint in (start, stop)
        )
        return np.cumsum(start_counts - stop_counts)[:-1] > 0

    def sum_per_row(values: np.ndarray) -> np.ndarray:
        return np.diff(batches.sizes_to_bounds(values)[words.bounds])

    is_removed = mark_covered_words(is_later)
    is_repeated = mark_covered_words(np.ones_like(is_later))
    continues_span = np.concatenate(
        [[False], is_removed[1:] & is_removed[:-1], [False]]
    )[: len(is_removed) + 1]
    continues_span[words.bounds] = False
    span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    span_stops = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    rows = text_indices[span_starts]
    byte_starts = words.starts[span_starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[span_stops], text_bounds[rows + 1]
    )
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    deduped_bytes = np.delete(
        words.data, batches.concat_ranges(byte_starts, byte_stops - byte_starts)
    )
    deduped_bounds = (
        text_bounds - batches.sizes_to_bounds(byte_stops - byte_starts)[span_bounds]
    )
    merged_spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[rows], span_stops - words.bounds[rows]],
        ["start", "stop"],
    )
    return (
        batches.to_string_array(deduped_bytes, deduped_bounds),
        np.diff(words.bounds),
        sum_per_row(is_repeated),
        sum_per_row(is_removed),
        batches.to_list_array(merged_spans, span_bounds),
    )


def _pack_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Pack ranges of word hashes into binary values that Spark sorts word by word."""
    data = hashes[batches.concat_ranges(starts, stops - starts)].view(np.uint8)
    bounds = batches.sizes_to_bounds((stops - starts) * hashes.itemsize)
    return batches.to_string_array(data, bounds, pa.large_binary()).cast(pa.binary())


def _unpack_hashes(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`_pack_hashes` into a zero-padded matrix and per-row lengths."""
    data, bounds = batches.text_bytes(packed)
    matrix = np.zeros((len(packed), width), np.uint32)
    lengths = np.diff(bounds) // matrix.itemsize
    matrix[np.arange(width) < lengths[:, None]] = data.view(np.uint32)
    return matrix, lengths
