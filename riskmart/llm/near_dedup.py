"""Cluster near duplicates with b-bit MinHash, without enumerating all pairs in a cluster.

Documents that share an LSH bucket are candidates. Candidate pairs are filtered by the similarity
estimated from their signatures, and become edges only after verification on the full shingle sets.
Every candidate pair is either checked or already connected, in three progressively smaller stages:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket member is compared with the leader (smallest id). This connects nearly all clusters.
3. Buckets whose other members still span several components are split into blocks of bounded size.
   Tasks compare two blocks at a time and emit only edges that merge components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.expressions import aggregate
from riskmart.llm import batches
from riskmart.llm.components import connected_components
from riskmart.llm.frames import (
    WORD_PATTERN,
    store,
    checkpoint_with_metrics,
    unique_column_name,
    limit_arrow_batch_size,
)
from riskmart.llm.minhash import MinHash

BLOCK_SHINGLES = 500_000
# Fixed per-document overhead, measured in shingles. This also bounds a block's row count.
ROW_SHINGLES = 250
# For buckets with at least this many components, it pays to prune members before comparing them.
CROWDED_BUCKET_COMPONENTS = 64


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. A text that is null or has no words never matches. Neither does a row with a null
    id, which gets a null component and is kept. Rows that share an id are treated as one document,
    which can match on any of their texts. Other columns are ignored, and empty input produces empty
    output.
    """
    sketches, roots = _sketch_and_cluster(docs, minhash)
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the input rows kept by :func:`find_near_duplicates`, deduplicated by non-null id."""
    _, roots = _sketch_and_cluster(docs, minhash)
    duplicate_ids = roots.select(
        F.col("doc_id").alias(temp_col := unique_column_name(docs, "dropped"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc_nulls_last("text"))
    )
    deduped = (
        docs.filter("doc_id IS NOT NULL")
        .join(duplicate_ids, docs["doc_id"] == duplicate_ids[temp_col], "left_anti")
        .withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    return deduped.union(docs.filter("doc_id IS NULL"))


def _sketch_and_cluster(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and ``doc_id, root`` for documents that duplicate a smaller id."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = store(
        texts.select("doc_id", minhash.sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = store(
        aggregate(
            eligible,
            ["digest"],
            "min(doc_id) AS doc_id",
            *(
                f"first({name}) AS {name}"
                for name in ("n_shingles", "signature", "buckets")
            ),
        ),
        like=sketches,
    )
    exact_matches = eligible.select("digest", F.col("doc_id").alias("copy")).join(
        representatives, "digest"
    )
    members = _bucket_members(representatives)
    candidates = store(
        texts.filter(F.col("text").rlike(WORD_PATTERN))
        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", minhash.shingles("text").alias("shingles"))
    )
    leader_edges = _find_leader_edges(members, representatives, candidates, minhash)
    components = connected_components(
        leader_edges.union(exact_matches.select("copy", "doc_id")), like=sketches
    )
    unresolved, metrics = _find_unresolved_members(members, components, representatives)
    if metrics["rows"]:
        block_edges = _find_block_edges(
            unresolved, representatives, candidates, minhash
        )
        merges = connected_components(block_edges, like=unresolved)
        remapped = components.join(merges.toDF("root", "merged"), "root", "left")
        components = remapped.select("node", F.coalesce("merged", "root")).union(merges)
    return sketches, components.toDF("doc_id", "root")


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, leader`` for multi-document buckets; the leader is the minimum id."""
    exploded = representatives.select(F.explode("buckets").alias("bucket"), "doc_id")
    id_ranges = aggregate(
        exploded, ["bucket"], "min(doc_id) AS leader", "max(doc_id) AS last"
    )
    shared_buckets = store(
        id_ranges.filter("leader < last").drop("last"), like=representatives
    )
    return store(
        exploded.join(shared_buckets.hint("shuffle_hash"), "bucket"),
        like=representatives,
    )


def _find_leader_edges(
    members: DataFrame,
    representatives: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        values = lookup.select("doc_id", column)
        return pairs.join(values.toDF("doc_id", "own"), "doc_id").join(
            values.toDF("leader", "other"), "leader"
        )

    pairs = members.filter("doc_id != leader").select("doc_id", "leader").distinct()
    meets_cutoff = minhash.estimate("own", "other") >= minhash.lowest_estimate
    filtered_pairs = (
        join_pair_values(pairs, representatives, "signature")
        .filter(meets_cutoff)
        .drop("own", "other")
    )
    n_common = F.expr("bigint(size(array_intersect(own, other)))")
    is_match = minhash.is_linked(n_common, F.size("own") + F.size("other"))
    return (
        join_pair_values(filtered_pairs, candidates, "shingles")
        .filter(is_match)
        .select("doc_id", "leader")
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, representatives: DataFrame
) -> tuple[DataFrame, dict]:
    """Find the members of buckets that span several components, excluding the leader.

    Returns the members with per-bucket statistics, and the checkpoint metrics. ``main`` is the
    bucket's largest component by weight, whose members need not be compared with each other.
    """
    weights = representatives.selectExpr(
        "doc_id", f"n_shingles + {ROW_SHINGLES} AS weight"
    )
    labeled_members = store(
        members.filter("doc_id != leader")
        .join(weights, "doc_id")
        .join(components.toDF("doc_id", "root"), "doc_id", "left")
        .selectExpr(
            "bucket", "doc_id", "coalesce(root, doc_id) AS component", "weight"
        ),
        like=members,
    )
    bucket_stats = aggregate(
        aggregate(labeled_members, ["bucket", "component"], "sum(weight) AS weight"),
        ["bucket"],
        "max(struct(weight, component)).component AS main",
        f"ceil(max(weight) / {BLOCK_SHINGLES}) AS main_blocks",
        f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES}) AS other_blocks",
        f"count(*) >= {CROWDED_BUCKET_COMPONENTS} AS is_crowded",
    )
    unresolved_buckets = store(
        bucket_stats.filter("other_blocks > 0"), like=labeled_members
    )
    return checkpoint_with_metrics(
        labeled_members.join(unresolved_buckets, "bucket"), like=labeled_members
    )


def _find_isolated_members(
    unresolved: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find members of crowded buckets with too many unique shingles to match any other member.

    Boilerplate fills buckets with texts that have little else in common. This check is exact, and
    its cost is linear in their total size rather than quadratic in their number.
    """
    crowded_docs = candidates.join(
        unresolved.filter("is_crowded"), "doc_id", "left_semi"
    )
    shingles = crowded_docs.selectExpr("doc_id", "explode(shingles) AS shingle")
    id_ranges = aggregate(
        shingles, ["shingle"], "min(doc_id) AS doc_id", "max(doc_id) AS last"
    )
    unique_counts = aggregate(
        id_ranges.filter("doc_id = last"), ["doc_id"], "count(*) AS own"
    )
    sizes = aggregate(
        crowded_docs, ["doc_id"], "sum(size(shingles)) AS size", "count(*) AS texts"
    )
    n_shared = F.col("size") - F.col("own")
    is_isolated = ~minhash.is_linked(n_shared, F.col("size") + n_shared) & (
        F.col("texts") == 1
    )
    return (
        unique_counts.join(sizes, "doc_id")
        .filter(is_isolated)
        .selectExpr("doc_id AS loner")
    )


def _find_block_edges(
    unresolved: DataFrame,
    representatives: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Find edges between components by comparing each bucket's blocks pairwise.

    Pairs in which both blocks belong to the main component are skipped.
    """

    def compare_block_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _compare_blocks(minhash, *(part.as_py() for part in key), rows)

    isolated = _find_isolated_members(unresolved, candidates, minhash)
    remaining = unresolved.join(
        isolated, F.expr("doc_id = loner AND is_crowded"), "left_anti"
    )
    block_id = """if(
        component = main,
        other_blocks + pmod(xxhash64(doc_id), main_blocks),
        pmod(xxhash64(doc_id), other_blocks)
    )"""
    paired_blocks = (
        "sequence(0, other_blocks + if(component = main, 0, main_blocks) - 1)"
    )
    return (
        remaining.join(representatives, "doc_id")
        .join(candidates, "doc_id")
        .selectExpr("*", f"{block_id} AS block", f"explode({paired_blocks}) AS partner")
        .selectExpr(
            "bucket",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
            "block > partner AS is_second",
            "component",
            "signature",
            "buckets",
            "shingles",
        )
        .groupBy("bucket", "first_block", "second_block")
        .applyInArrow(compare_block_pair, "node long, root long")
    )


def _compare_blocks(
    minhash: MinHash, bucket: int, first_block: int, second_block: int, rows: pa.Table
) -> pa.Table:
    """Return edges that merge components with matches across two blocks, or within one block."""
    signatures, buckets = (
        batches.flatten_list_array(rows[name])[0].reshape(len(rows), -1)
        for name in ("signature", "buckets")
    )
    earlier_bands = buckets[:, : (buckets[0] == bucket).argmax()]
    shingles, bounds = batches.flatten_list_array(rows["shingles"])
    shingles = shingles.view(np.uint64)
    sizes = np.diff(bounds)
    is_second = np.asarray(rows["is_second"])
    initial_components = np.asarray(rows["component"])
    components = initial_components.copy()
    row_indices = np.arange(len(rows))
    for row in np.flatnonzero(~is_second):
        should_compare = row_indices > row if first_block == second_block else is_second
        candidates = np.flatnonzero(should_compare & (components != components[row]))
        # A pair that shares several buckets is compared only in the first of them.
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
        ]
        if len(candidates):
            estimates = minhash.estimates(signatures[row], signatures[candidates])
            candidates = candidates[estimates >= minhash.lowest_estimate]
        if len(candidates):
            left = shingles[bounds[row] : bounds[row + 1]]
            right = shingles[
                batches.concat_ranges(bounds[candidates], sizes[candidates])
            ]
            is_common = (
                left[np.minimum(np.searchsorted(left, right), len(left) - 1)] == right
            )
            n_common = np.diff(
                batches.sizes_to_bounds(is_common)[
                    batches.sizes_to_bounds(sizes[candidates])
                ]
            )
            matches = candidates[
                minhash.is_linked(n_common, len(left) + sizes[candidates])
            ]
            components[np.isin(components, components[matches])] = components[row]
    nodes, first_indices = np.unique(initial_components, return_index=True)
    is_merged = nodes != components[first_indices]
    return pa.table(
        {"node": nodes[is_merged], "root": components[first_indices][is_merged]}
    )
