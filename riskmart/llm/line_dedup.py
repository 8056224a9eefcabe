"""Corpus-wide line deduplication using sliding windows of consecutive lines.

Only hashes and positions are shuffled to find duplicates. Joining each window to its first
occurrence would skew on frequent windows, so the job groups first occurrences by document and
treats every other window as a duplicate. With partial aggregation, even a window that appears in a
third of all documents shuffles only one row per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.frames import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_by_document,
    document_key_columns,
)


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, into: str = "deduped"
) -> DataFrame:
    """Remove duplicate lines, writing the result to the struct column ``into``.

    The column is added or replaced, with fields ``text``, ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n`` and matched exactly using a 128-bit hash. A line is removed if it is
    part of ``window`` consecutive lines that occurred earlier in the same text or in one with a
    smaller ``doc_id``. Windows with no words are ignored.

    Every row is retained, even if all its lines are removed. A null text stays null and has zero
    lines, and a text shorter than the window is unchanged. Null ids are ordered last, and different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document: they get the same result and are not duplicates of each other. Empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    first_starts = F.coalesce(F.col(into)["firsts"], F.array().cast("array<int>"))

    def build_result(lines: Column, kept_lines: Column) -> Column:
        n_lines, n_kept = (
            F.zeroifnull(F.array_size(col)).cast("long") for col in (lines, kept_lines)
        )
        return F.struct(
            F.array_join(kept_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - n_kept).alias("removed_lines"),
        )

    def deduplicate(lines: Column) -> Column:
        dup_starts = F.array_except(_window_starts(lines, window), first_starts)
        dup_positions = F.flatten(
            F.transform(dup_starts, lambda start: F.sequence(start, start + window - 1))
        )
        kept_positions = F.array_except(
            F.transform(lines, lambda _, position: position), dup_positions
        )
        kept_lines = F.transform(kept_positions, lambda position: lines[position])
        return _let(kept_lines, lambda kept_lines: build_result(lines, kept_lines))

    joined = join_by_document(docs.drop(into), _first_occurrences(docs, window), into)
    return joined.withColumn(into, _let(F.split("text", "\n"), deduplicate))


def _first_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start positions of windows that are first occurrences."""
    lines = F.col("lines")

    def hash_window(start: Column) -> Column:
        window_lines = _window_at(lines, start, window)
        hashes = (
            F.xxhash64(F.lit(salt), window_lines).alias(salt)
            for salt in ("high", "low")
        )
        return F.struct(*hashes, start.alias("start"))

    return (
        docs.select(*document_key_columns(docs), F.split("text", "\n").alias("lines"))
        .select(
            *DOCUMENT_KEY,
            F.inline(F.transform(_window_starts(lines, window), hash_window))
        )
        .groupBy("high", "low")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )


def _window_starts(lines: Column, window: int) -> Column:
    """Return the start positions of full windows that contain at least one word."""

    def is_valid_start(start: Column) -> Column:
        has_word = F.exists(
            _window_at(lines, start, window), lambda line: line.rlike(WORD_PATTERN)
        )
        return (start + window <= F.size(lines)) & has_word

    return F.filter(F.transform(lines, lambda _, position: position), is_valid_start)


def _window_at(lines: Column, start: Column, window: int) -> Column:
    """Return the window of lines beginning at ``start``.

    Avoids ``slice``, which inside a lambda would copy all of a text's lines for every window.
    """
    return F.array(*(F.get(lines, start + offset) for offset in range(window)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas in ``body`` refer to it."""
    return F.transform(F.array(value), body)[0]
