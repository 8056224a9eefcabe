"""Exact top-k inner product search with a vector-approximation file (Weber et al., 1998).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its
bit-packed cell indices, a tenth of its size. Queries are compared with these approximations block
by block, giving lower and upper score bounds that prune almost all rows. Exact scores are then
computed for the best candidates only, until every query's top k is final.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm import batches
from riskmart.llm.frames import checkpoint_with_metrics
from riskmart.schema import DataError

_QUERIES_PER_PRODUCT = 128
_BOUND_COLUMNS = ("query_id", "vec_id", "lower", "upper")


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bits: int = 6,
    block_rows: int = 16_384,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id. Rows with a null id, vector or component are dropped, and rows are deduplicated
    by id, keeping the smallest vector. Shorter vectors are zero-padded. If either input is empty,
    so is the result. Raises :class:`DataError` if scores could overflow 64 bits.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k is at least 1, and a cell number has 1 to 8 bits")
    # Among duplicate vectors, only those with the smallest ids can appear in a query's top k.
    duplicate_rank = F.expr("row_number() OVER (PARTITION BY vector ORDER BY vec_id)")
    candidates = (
        _prepare_vectors(vectors)
        .withColumn("copy_no", duplicate_rank)
        .filter(f"copy_no <= {k + 1}")
    )
    queries, query_stats = _checkpoint_vectors(_prepare_vectors(queries))
    vectors, vector_stats = _checkpoint_vectors(candidates.drop("copy_no"))
    dimensions = max(query_stats["dimensions"], vector_stats["dimensions"], 1)
    max_score = query_stats["largest"] * vector_stats["largest"] * dimensions
    if max_score >= 2**63:
        raise DataError("the vectors are too large for 64-bit scores")
    cells = _Cells.fit(vectors, dimensions, bits)
    scanner = _BoundsScanner(
        cells, k, skip_own_id, np.float64 if max_score < 2**53 else np.int64
    )
    approximations = vectors.select(
        "vec_id", cells.approximate("vector").alias("cells")
    )
    num_query_blocks, num_blocks = (
        max(math.ceil(stats["rows"] / block_rows), 1)
        for stats in (query_stats, vector_stats)
    )
    bounds = (
        _replicate_blocks(queries, "query_block", num_query_blocks, "block", num_blocks)
        .cogroup(
            _replicate_blocks(
                approximations, "block", num_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: scanner(left, right),
            " long, ".join(_BOUND_COLUMNS) + " long",
        )
    )
    return _refine(bounds, queries, vectors, k)


@dataclass(frozen=True)
class _Cells:
    """Inclusive lower and upper bounds of each quantization cell, with one row per dimension."""

    bits: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dimensions: int, bits: int) -> "_Cells":
        """Fit cell boundaries at approximate quantiles. They affect speed but not results."""
        probabilities = [cell / 2**bits for cell in range(1, 2**bits)]
        padded = f"concat(vector, array_repeat(0L, {dimensions} - size(vector)))"
        dimension_stats = (
            vectors.selectExpr(f"posexplode({padded}) AS (dimension, x)")
            .groupBy("dimension")
            .agg(
                F.min("x"),
                F.percentile_approx("x", probabilities, 4 * 2**bits),
                F.max("x"),
            )
        )
        lows, highs = np.zeros((2, dimensions, 2**bits), np.int64)
        for dimension, min_value, splits, max_value in dimension_stats.collect():
            lows[dimension] = [min_value, *splits]
            highs[dimension] = [*(split - 1 for split in splits), max_value]
        return cls(bits, lows, highs)

    def approximate(self, vector_col: str) -> Column:
        """Quantize each vector and pack its cell indices into bytes."""

        @F.arrow_udf("binary")
        def pack(column: pa.Array) -> pa.Array:
            values = _to_matrix(column, len(self.lows)).T
            cell_indices = np.stack(
                [
                    low.searchsorted(x, "right") - 1
                    for low, x in zip(self.lows, values, strict=True)
                ]
            )
            cell_bits = np.unpackbits(
                cell_indices.T.astype(np.uint8)[..., None], 2, self.bits, "little"
            )
            return pa.array(
                map(bytes, np.packbits(cell_bits.reshape(len(column), -1), axis=1))
            )

        return pack(vector_col)

    def corners(self, packed: pa.Array) -> np.ndarray:
        """Decode each approximation into its cells' lower bounds followed by their upper bounds."""
        dimensions = np.arange(len(self.lows))
        packed_bytes = batches.text_bytes(packed)[0].reshape(len(packed), -1)
        cell_bits = np.unpackbits(packed_bytes, 1, len(dimensions) * self.bits)
        cell_indices = np.packbits(
            cell_bits.reshape(len(packed), -1, self.bits), 2, "little"
        )[..., 0]
        return np.hstack(
            [self.lows[dimensions, cell_indices], self.highs[dimensions, cell_indices]]
        )


@dataclass(frozen=True)
class _BoundsScanner:
    """Computes score bounds per pair of query and vector blocks, without loss of precision."""

    cells: _Cells
    k: int
    skip_own_id: bool
    number_type: type

    def __call__(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        candidates = [np.zeros((len(_BOUND_COLUMNS), 0), np.int64)]
        if len(block):
            block = block.sort_by("vec_id")
            corners = self.cells.corners(block["cells"].combine_chunks()).astype(
                self.number_type
            )
            for query_batch in queries.to_batches(_QUERIES_PER_PRODUCT):
                candidates.append(
                    self._contenders(query_batch, np.asarray(block["vec_id"]), corners)
                )
        return pa.table(dict(zip(_BOUND_COLUMNS, np.hstack(candidates), strict=True)))

    def _contenders(
        self, queries: pa.RecordBatch, vec_ids: np.ndarray, corners: np.ndarray
    ):
        """Return candidate bounds, pruning rows provably outranked by ``k`` others in the block."""
        query_ids = np.asarray(queries["vec_id"])
        weights = _to_matrix(queries["vector"], len(self.cells.lows)).astype(
            self.number_type
        )
        positive = np.maximum(weights, 0)
        negative = np.minimum(weights, 0)
        lower = (np.hstack([positive, negative]) @ corners.T).astype(np.int64)
        upper = (np.hstack([negative, positive]) @ corners.T).astype(np.int64)
        is_self_match = (query_ids[:, None] == vec_ids) & self.skip_own_id
        lower[is_self_match] = np.iinfo(np.int64).min
        kth_index = max(len(vec_ids) - self.k, 0)
        threshold = np.partition(lower, kth_index, axis=1)[:, [kth_index]]
        meets_threshold = lower >= threshold
        wins_tie = (
            np.cumsum(meets_threshold, axis=1, dtype=np.int32) - meets_threshold
            < self.k
        )
        rows, columns = np.nonzero(
            ((upper > threshold) | (upper == threshold) & wins_tie) & ~is_self_match
        )
        return np.stack(
            [
                query_ids[rows],
                vec_ids[columns],
                lower[rows, columns],
                upper[rows, columns],
            ]
        )


def _refine(
    bounds: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Rescore candidates exactly, in descending order of upper bound and in growing batches.

    Rescoring sets both bounds to the exact score. A query is resolved once its ``k`` highest upper
    bounds are all exact, since no remaining candidate can then outrank them.
    """
    query_partition = "PARTITION BY query_id"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    score_expr = "aggregate(zip_with(query, vector, (q, x) -> coalesce(q * x, 0)), 0L, (a, b) -> a + b)"
    rescore_depth = 16 * k
    while True:
        ranked, metrics = checkpoint_with_metrics(
            bounds.selectExpr(
                "*",
                f"nth_value(lower, {k}) OVER ({query_partition} ORDER BY lower DESC {unbounded_frame}) AS bar",
            )
            .filter("bar IS NULL OR upper >= bar")
            .selectExpr(
                *_BOUND_COLUMNS,
                f"row_number() OVER ({query_partition} ORDER BY upper DESC, vec_id) AS rank",
            )
            .selectExpr(
                "*",
                f"max(rank <= {k} AND lower < upper) OVER ({query_partition}) AS in_doubt",
            )
            .filter(f"in_doubt OR rank <= {k}"),
            doubts="count_if(in_doubt)",
        )
        if not metrics["doubts"]:
            return ranked.selectExpr("query_id", "rank", "vec_id", "upper AS score")
        needs_rescore = F.expr(
            f"in_doubt AND rank <= {rescore_depth} AND lower < upper"
        )
        rescored = (
            ranked.filter(needs_rescore)
            .join(vectors, "vec_id")
            .join(queries.toDF("query_id", "query"), "query_id")
            .selectExpr("query_id", "vec_id", f"{score_expr} AS score")
        )
        bounds = (
            ranked.filter(~needs_rescore)
            .select(*_BOUND_COLUMNS)
            .union(rescored.select("*", "score"))
        )
        rescore_depth *= 8


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
        )
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(
            F.expr(
                "min(if(size(array_compact(vector)) = size(vector), vector, NULL)) AS vector"
            )
        )
        .filter("vector IS NOT NULL")
    )


def _checkpoint_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    max_abs_component = (
        "greatest(abs(double(array_max(vector))), abs(double(array_min(vector))))"
    )
    return checkpoint_with_metrics(
        df,
        dimensions="coalesce(max(size(vector)), 0)",
        largest=f"coalesce(max({max_abs_component}), 0)",
    )


def _replicate_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    """Hash rows into blocks and replicate each block for every block of the other table."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
        f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
    ).groupBy("query_block", "block")


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values, offsets = batches.flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix
