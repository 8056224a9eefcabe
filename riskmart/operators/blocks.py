"""Feature block definitions for the mart: the aggregations computed from each history table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from riskmart.functions.expressions import aggregate, replace_columns
from riskmart.functions.numbers import zero_if_null
from riskmart.operators.rollup import Feature, Stat, get_measure_columns, roll_up
from riskmart.schema import KEY, require_columns


@dataclass(frozen=True)
class FeatureBlock:
    """Features of one data source, with one row per case.

    Attributes:
        name: Name used for the block's stored table and its packed column.
        sources: The features to compute from each history table.
        any_source: Whether to include cases from any source table, or only from the first.
        zero_filled: Columns filled with 0 when a case is missing from a source table.
        null_in_mart: Columns that keep their nulls in the mart; all others are zero-filled.
    """

    name: str
    sources: Mapping[str, tuple[Feature, ...]]
    any_source: bool = False
    zero_filled: tuple[str, ...] = ()
    null_in_mart: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """Names of all features, in order."""
        return [
            feature.name for features in self.sources.values() for feature in features
        ]


def build_block(block: FeatureBlock, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate a block's history tables and combine the results without an extra shuffle."""
    rollups = []
    for table, features in block.sources.items():
        require_columns(tables[table], [KEY, *get_measure_columns(features)], table)
        rollups.append(roll_up(tables[table], features))
    if block.any_source:
        # A full outer join would return the same rows but lose the partitioning by case.
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), rollups
        )
        joined = aggregate(
            unioned, [KEY], *(f"max({name}) AS {name}" for name in block.columns)
        )
    else:
        joined = reduce(
            lambda left, right: left.join(right.hint("merge"), KEY, "left"), rollups
        )
    return replace_columns(
        joined, {name: zero_if_null(name) for name in block.zero_filled}
    )


def _make_features(
    prefix: str, measures: Sequence[str], **stats: Stat
) -> tuple[Feature, ...]:
    return tuple(
        Feature(f"{prefix}_{measure}_{suffix}", stat, measure)
        for measure in measures
        for suffix, stat in stats.items()
    )


def _bureau_a_block(
    name: str, table: str, measures: Sequence[str], **stats: Stat
) -> FeatureBlock:
    count = Feature(f"{name}_record_count", Stat.COUNT)
    return FeatureBlock(
        name, {table: (count, *_make_features(name, measures, **stats))}
    )


# Amounts, days past due and instalment counts that bureau A reports per contract.
BUREAU_A1_MEASURES = (
    "debtoutstand_525a",
    "debtoverdue_47a",
    "dpdmax_139p",
    "dpdmax_757p",
    "monthlyinstlamount_332a",
    "monthlyinstlamount_674a",
    "numberofinstls_229l",
    "numberofinstls_320l",
    "numberofoutstandinstls_520l",
    "numberofoutstandinstls_59l",
    "numberofoverdueinstlmax_1039l",
    "numberofoverdueinstlmax_1151l",
    "numberofoverdueinstls_725l",
    "numberofoverdueinstls_834l",
    "outstandingamount_354a",
    "outstandingamount_362a",
    "overdueamount_31a",
    "overdueamount_659a",
    "overdueamountmax_155a",
    "overdueamountmax_35a",
    "residualamount_488a",
    "residualamount_856a",
    "totalamount_6a",
    "totalamount_996a",
    "totaldebtoverduevalue_178a",
    "totaldebtoverduevalue_718a",
    "totaloutstanddebtvalue_39a",
    "totaloutstanddebtvalue_668a",
)

# The subset of 16 measures related to debt or arrears.
BUREAU_A1_LIGHT_MEASURES = (
    "debtoutstand_525a",
    "debtoverdue_47a",
    "dpdmax_139p",
    "dpdmax_757p",
    "numberofoverdueinstlmax_1039l",
    "numberofoverdueinstlmax_1151l",
    "numberofoverdueinstls_725l",
    "numberofoverdueinstls_834l",
    "overdueamount_31a",
    "overdueamount_659a",
    "overdueamountmax_155a",
    "overdueamountmax_35a",
    "totaldebtoverduevalue_178a",
    "totaldebtoverduevalue_718a",
    "totaloutstanddebtvalue_39a",
    "totaloutstanddebtvalue_668a",
)

# Days past due, overdue amounts and collateral that bureau A reports per monthly payment.
BUREAU_A2_MEASURES = (
    "pmts_dpd_1073p",
    "pmts_dpd_303p",
    "pmts_overdue_1140a",
    "pmts_overdue_1152a",
    "collater_valueofguarantee_1124l",
    "collater_valueofguarantee_876l",
)

PERSON = FeatureBlock(
    "person",
    {
        "person_1": (
            Feature("person1_record_count", Stat.COUNT),
            Feature("person1_income_mean", Stat.MEAN, "mainoccupationinc_384a"),
            Feature("person1_income_max", Stat.MAX, "mainoccupationinc_384a"),
            Feature("person1_income_min", Stat.MIN, "mainoccupationinc_384a"),
            Feature("person1_childnum_max", Stat.MAX, "childnum_185l"),
        ),
        "person_2": (
            Feature("person2_record_count", Stat.COUNT),
            Feature("person2_num_group1_max", Stat.MAX, "num_group1"),
            Feature("person2_num_group2_max", Stat.MAX, "num_group2"),
        ),
    },
    null_in_mart=(
        "person1_income_mean",
        "person1_income_max",
        "person1_income_min",
        "person1_childnum_max",
    ),
)

APPLPREV = FeatureBlock(
    "applprev",
    {
        "applprev_1": (
            Feature("applprev_count", Stat.COUNT),
            Feature("applprev_credamount_mean", Stat.MEAN, "credamount_590a"),
            Feature("applprev_credamount_max", Stat.MAX, "credamount_590a"),
            Feature("applprev_annuity_mean", Stat.MEAN, "annuity_853a"),
            Feature("applprev_annuity_max", Stat.MAX, "annuity_853a"),
            Feature("applprev_currdebt_mean", Stat.MEAN, "currdebt_94a"),
            Feature("applprev_outstanding_mean", Stat.MEAN, "outstandingdebt_522a"),
            Feature("applprev_max_dpd", Stat.MAX, "actualdpd_943p"),
            Feature("applprev_tenor_mean", Stat.MEAN, "tenor_203l"),
            Feature("applprev_pmtnum_max", Stat.MAX, "pmtnum_8l"),
        )
    },
)

BUREAU_B = FeatureBlock(
    "bureau_b",
    {
        "bureau_b_1": (
            Feature("bureau_b1_count", Stat.COUNT),
            Feature("bureau_b1_dpd_550_max", Stat.MAX, "dpd_550p"),
            Feature("bureau_b1_dpd_550_mean", Stat.MEAN, "dpd_550p"),
            Feature("bureau_b1_dpd_733_max", Stat.MAX, "dpd_733p"),
            Feature("bureau_b1_dpd_733_mean", Stat.MEAN, "dpd_733p"),
            Feature("bureau_b1_dpdmax_max", Stat.MAX, "dpdmax_851p"),
            Feature("bureau_b1_dpdmax_mean", Stat.MEAN, "dpdmax_851p"),
            Feature("bureau_b1_debtpastdue_max", Stat.MAX, "debtpastduevalue_732a"),
            Feature("bureau_b1_debtpastdue_sum", Stat.SUM, "debtpastduevalue_732a"),
            Feature("bureau_b1_debtvalue_max", Stat.MAX, "debtvalue_227a"),
            Feature("bureau_b1_debtvalue_sum", Stat.SUM, "debtvalue_227a"),
            Feature(
                "bureau_b1_overdueamountmax_max", Stat.MAX, "overdueamountmax_950a"
            ),
            Feature(
                "bureau_b1_maxdebtpastdue_max", Stat.MAX, "maxdebtpduevalodued_3940955a"
            ),
            Feature("bureau_b1_credlmt_1052_max", Stat.MAX, "credlmt_1052a"),
            Feature("bureau_b1_credlmt_228_max", Stat.MAX, "credlmt_228a"),
            Feature("bureau_b1_totalamount_503_sum", Stat.SUM, "totalamount_503a"),
            Feature("bureau_b1_totalamount_881_sum", Stat.SUM, "totalamount_881a"),
            Feature("bureau_b1_numberofinstls_max", Stat.MAX, "numberofinstls_810l"),
            Feature("bureau_b1_pmtnumpending_max", Stat.MAX, "pmtnumpending_403l"),
        ),
        "bureau_b_2": (
            Feature("bureau_b2_payment_record_count", Stat.COUNT),
            Feature("bureau_b2_payment_dpd_max", Stat.MAX, "pmts_dpdvalue_108p"),
            Feature("bureau_b2_payment_dpd_mean", Stat.MEAN, "pmts_dpdvalue_108p"),
            Feature("bureau_b2_payment_overdue_max", Stat.MAX, "pmts_pmtsoverdue_635a"),
            Feature("bureau_b2_payment_overdue_sum", Stat.SUM, "pmts_pmtsoverdue_635a"),
            Feature("bureau_b2_num_group1_max", Stat.MAX, "num_group1"),
            Feature("bureau_b2_num_group2_max", Stat.MAX, "num_group2"),
        ),
    },
    any_source=True,
    zero_filled=(
        "bureau_b1_count",
        "bureau_b2_payment_record_count",
        "bureau_b2_num_group1_max",
        "bureau_b2_num_group2_max",
    ),
)

BUREAU_A1 = _bureau_a_block(
    "bureau_a1",
    "bureau_a_1",
    BUREAU_A1_MEASURES,
    max=Stat.MAX,
    mean=Stat.MEAN_OF_CHUNK_MEANS,
    sum=Stat.SUM,
)

BUREAU_A1_LIGHT = _bureau_a_block(
    "bureau_a1_light",
    "bureau_a_1",
    BUREAU_A1_LIGHT_MEASURES,
    max=Stat.MAX,
    sum=Stat.SUM,
)

BUREAU_A2_LIGHT = _bureau_a_block(
    "bureau_a2_light",
    "bureau_a_2",
    BUREAU_A2_MEASURES,
    max=Stat.MAX,
    mean=Stat.MEAN_OF_CHUNK_MEANS,
    sum=Stat.SUM,
)

BUREAU_A1_POOLED = FeatureBlock(
    "bureau_a1_pooled",
    {
        "bureau_a_1": (
            Feature("chunk_count", Stat.CHUNK_COUNT),
            *_make_features("bureau_a1", BUREAU_A1_MEASURES, mean=Stat.MEAN),
        )
    },
)
