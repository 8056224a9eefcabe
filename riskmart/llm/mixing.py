"""Mix sources to target weights using systematic sampling, in pure Spark SQL.

Each document's expected copy count is ``target / source size``. Within a source, documents are
sorted and their expected counts are accumulated in a running sum that starts at a random offset. A
document is sampled once for each integer the sum crosses at its row. Sorting by size stratifies the
sample by document length, so a source misses its target by no more than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    store,
    checkpoint_with_metrics,
    unique_column_name,
    word_count,
)
from riskmart.operators.ordering import with_row_numbers, with_running_sums
from riskmart.session import small_frame

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weights = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class Mixture:
    """A word budget of ``scale`` times the corpus size, allocated to sources by ``weights``.

    Each source is capped at ``max_repeats`` repetitions, and any shortfall is redistributed to the
    other sources.
    """

    weights: Weights
    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.scale < 0 or not 0 < self.max_repeats < 10_000:
            raise ValueError(
                "scale can't be negative, and max_repeats lies between 1 and 9,999"
            )


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key None matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = small_frame(
            sources.sparkSession, weights.items(), "name string, given double"
        )
        joined = sources.join(F.broadcast(lookup), F.expr("source <=> name"), "left")
        return joined.select(
            *sources.columns, F.coalesce("given", F.lit(default)).alias("weight")
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.selectExpr(
            "*", "0 AS lane", "struct(source IS NULL, source) AS place"
        )
        weight = F.lit([float(value) for value in cycle])[F.col("turn") % len(cycle)]
        numbered = with_row_numbers(keyed, ["lane"], "place", "turn")
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each input row.

    Sizes are word counts, and ``taken`` is ``size * copies``. A null or empty text has size 0 and
    is never sampled. Null is treated as its own source, and sources without a positive weight are
    not sampled. Rows with the same id, source and text are all counted and get the same number of
    copies. Ties in size are broken by a hash of the seed, id and text, so the plan is deterministic
    regardless of partitioning. Ids may be null, other columns are ignored, and empty input produces
    an empty plan.
    """
    return _compute_copy_counts(docs, mixture).selectExpr(
        "explode(array_repeat(doc_id, int(listed))) AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its :func:`plan_mixture` copy count."""
    plan_col = unique_column_name(docs, "plan")
    sampled = _compute_copy_counts(docs, mixture).filter("copies > 0")
    plan = sampled.select(F.struct(*DOCUMENT_KEY, "source", "copies").alias(plan_col))
    join_keys = zip(
        [*document_key_columns(docs), docs["source"]],
        [*DOCUMENT_KEY, "source"],
        strict=True,
    )
    joined = docs.join(
        plan, [key.eqNullSafe(plan[plan_col][field]) for key, field in join_keys]
    )
    return joined.withColumn(
        plan_col, F.explode(F.sequence(F.lit(1), f"{plan_col}.copies"))
    ).drop(plan_col)


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the ``target`` word count for each ``source, source_size`` row.

    Uses water-filling: all uncapped sources get the same number of words per unit of weight. That
    rate is raised whenever more sources reach their cap, until it converges.
    """
    cap = F.col("source_size") * float(mixture.max_repeats)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    weighted = store(mixture.weights(sources))
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        remaining_budget = F.sum(
            F.col("source_size") * mixture.scale - F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        [next_rate] = weighted.select(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_rate is None or next_rate <= rate * (1 + 1e-14):
            target = F.least(cap, weight * rate)
            return weighted.select("source", "source_size", target.alias("target"))
        rate = next_rate


def _compute_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``copies`` for each distinct document without shuffling any text.

    ``listed`` is the number of times the document appears in the input.
    """
    doc_sizes = docs.select(
        *document_key_columns(docs),
        "doc_id",
        "source",
        word_count("text").alias("size"),
    )
    distinct_docs = store(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("listed"))
    )
    sources = distinct_docs.groupBy("source").agg(
        F.expr("sum(size * listed) AS source_size")
    )
    targets, metrics = checkpoint_with_metrics(
        compute_source_targets(sources, mixture).withColumnRenamed("source", "name"),
        bytes="coalesce(sum(64L + coalesce(octet_length(name), 0)), 0)",
    )
    if metrics["bytes"] <= MAX_BROADCAST_BYTES:
        targets = F.broadcast(targets)
    # Decimal addition is exact, so the sums don't depend on how Spark range-partitions a source.
    keyed = distinct_docs.join(targets, F.expr("source <=> name")).selectExpr(
        "* EXCEPT (name)",
        "struct(source) AS lane",
        f"struct(size * listed, xxhash64({mixture.seed}L, doc, version), doc, version) AS place",
        "CAST(if(size > 0, target / source_size, 0) AS DECIMAL(16, 12)) AS expected",
    )
    offset = f"CAST(pmod(xxhash64({mixture.seed}L, source), 1000000000) / 1e9 AS DECIMAL(9, 9))"
    return (
        with_running_sums(keyed, ["lane"], "place", ["expected"])
        .selectExpr(
            "*", f"CAST(running_expected AS DECIMAL(30, 12)) + {offset} AS reached"
        )
        .selectExpr("*", "int(floor(reached) - floor(reached - expected)) AS copies")
    )
