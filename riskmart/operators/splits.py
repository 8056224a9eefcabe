"""Deterministic train/validation splits, samples and class weights.

Splits and samples are predicates on a hash of the case id. Input rows are not shuffled, and the
result doesn't depend on row order, partitioning or task retries.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.schema import KEY, SPLIT, TARGET

SEED = 42
VALID_SHARE = Fraction(1, 5)
TRAIN = "train"
VALID = "valid"

_HASH_BITS = 64
_BITS_PER_PASS = 12

QuotaFn = Callable[[dict[int, int]], dict[int, int]]


def hash_bucket(seed: int = SEED) -> Column:
    """Return a bucket (0-99) from the MD5 of '<case_id>#<seed>', reproducible in other systems."""
    digest = F.md5(F.concat(F.col(KEY).cast("string"), F.lit(f"#{seed}")))
    return F.conv(F.substring(digest, 1, 7), 16, 10).cast("int") % 100


def hash_split(seed: int = SEED, valid_percent: int = 20) -> Column:
    """Assign splits by case id alone. Assignments are stable, but class ratios are approximate."""
    return F.when(hash_bucket(seed) < valid_percent, VALID).otherwise(TRAIN)


def stratified_split(
    cases: DataFrame, seed: int = SEED, valid_share: Fraction = VALID_SHARE
) -> Column:
    """Assign splits so that validation gets exactly ``valid_share`` of each class, rounded up."""

    def compute_quotas(class_counts: dict[int, int]) -> dict[int, int]:
        return {label: math.ceil(n * valid_share) for label, n in class_counts.items()}

    return F.when(
        _sample_by_quota(cases, f"split#{seed}", compute_quotas), VALID
    ).otherwise(TRAIN)


def stratified_sample(cases: DataFrame, size: int, seed: int = SEED) -> Column:
    """Return a predicate that samples about ``size`` cases, preserving class proportions."""

    def compute_quotas(class_counts: dict[int, int]) -> dict[int, int]:
        total = sum(class_counts.values())
        return {
            label: min(n, round(Fraction(n * size, total)))
            for label, n in class_counts.items()
        }

    return _sample_by_quota(cases, f"sample#{seed}", compute_quotas)


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, used to fit models and encoders."""
    return df.filter(F.col(SPLIT) == TRAIN)


def validation_rows(df: DataFrame) -> DataFrame:
    """Return the validation split, held out for evaluation."""
    return df.filter(F.col(SPLIT) == VALID)


@dataclass(frozen=True)
class ClassCounts:
    """Class counts of the training data, and the weights that correct for class imbalance."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, cases: DataFrame) -> "ClassCounts":
        """Count the negative and positive cases."""
        target = F.col(TARGET)
        return cls(*cases.agg(F.count_if(target == 0), F.count_if(target == 1)).first())

    @property
    def rows(self) -> int:
        """Total row count across both classes."""
        return self.negatives + self.positives

    @property
    def balanced(self) -> tuple[float, float]:
        """Weights for classes 0 and 1 that give each a total weight of half the row count."""
        half = self.rows / 2
        return half / max(self.negatives, 1), half / max(self.positives, 1)

    @property
    def by_ratio(self) -> tuple[float, float]:
        """Weights for classes 0 and 1 that upweight positives by the negative-to-positive ratio."""
        return 1.0, self.negatives / max(self.positives, 1)


def value_by_class(values: tuple[float, float]) -> Column:
    """Return ``values[1]`` for defaults (target = 1) and ``values[0]`` otherwise."""
    return F.when(F.col(TARGET) == 1, values[1]).otherwise(values[0])


def _sample_by_quota(cases: DataFrame, salt: str, quota_fn: QuotaFn) -> Column:
    """Return a predicate that selects exactly each class's quota of cases, lowest hashes first.

    The hash cutoff is found by radix selection: count cases per hash prefix, then refine the bucket
    in which the quota is reached. This takes three or four narrow scans for a billion cases. For a
    fixed salt the hash is one-to-one on 64-bit ids, so distinct cases never collide.
    """
    case_hash = F.xxhash64(F.lit(salt), F.col(KEY).cast("bigint"))
    target = F.col(TARGET)
    is_selected = F.lit(False)
    is_candidate = F.lit(True)
    shift, remaining_quotas = _HASH_BITS, None
    while remaining_quotas is None or remaining_quotas:
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix = F.shiftright(case_hash, shift)
        histograms = _histograms(cases.filter(is_candidate), prefix)
        if remaining_quotas is None:
            class_counts = {
                label: sum(counts) for label, (_, counts) in histograms.items()
            }
            remaining_quotas = {
                label: quota
                for label, quota in quota_fn(class_counts).items()
                if quota > 0
            }
        is_candidate = F.lit(False)
        for label, quota in list(remaining_quotas.items()):
            prefixes, counts = histograms[label]
            running_totals = list(accumulate(counts))
            cutoff_idx = bisect_left(running_totals, quota)
            if running_totals[cutoff_idx] == quota or shift == 0:
                is_selected |= (target == label) & (prefix <= prefixes[cutoff_idx])
                del remaining_quotas[label]
            else:
                is_candidate |= (target == label) & (prefix == prefixes[cutoff_idx])
                remaining_quotas[label] = quota - (
                    running_totals[cutoff_idx] - counts[cutoff_idx]
                )
    return is_selected


def _histograms(
    cases: DataFrame, prefix: Column
) -> dict[int, tuple[list[int], list[int]]]:
    """Collect each class's sorted hash prefixes (at most 2**12) and their case counts."""
    histograms = {}
    for label, value, count in sorted(cases.groupBy(TARGET, prefix).count().collect()):
        prefixes, counts = histograms.setdefault(label, ([], []))
        prefixes.append(value)
        counts.append(count)
    return histograms
