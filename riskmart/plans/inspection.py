"""Jobs that profile raw input files and marts before model training."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.expressions import array_of, constant_array
from riskmart.operators import profiling
from riskmart.plans.stages import FINAL_MART, STATIC_MART, Stages
from riskmart.schema import (
    BOOLEAN,
    CATEGORICAL,
    CHUNK,
    NUMERIC,
    DataError,
    column_class,
)
from riskmart.session import pin, small_frame
from riskmart.sources.deliveries import catalog_folder
from riskmart.sources.tables import (
    APPLICANT_TABLES,
    BUREAU_TABLES,
    HISTORY_TABLES,
    Inputs,
)
from riskmart.sources.workspace import Workspace

log = logging.getLogger(__name__)

TABLE = "table_name"
MAX_LISTED_COLUMNS = 10

_METRICS_SCHEMA = "section string, item string, n bigint, ratio double"


def catalog_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each raw table's schema from file footers. Unreadable files are logged and skipped."""
    return Inputs(spark, data_dir).catalog()


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input file's schema or read error, to detect schema drift before loading."""
    return catalog_folder(spark, data_dir)


def inspect_base(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Profile the base table's shape, class balance and nulls. The report adds types and samples."""
    base = Inputs(spark, data_dir).read("case_base")
    metrics = pin(profiling.profile_labelled_table(base))
    samples = base.limit(profiling.SAMPLE_ROWS).selectExpr(
        profiling.row_as_json(base.columns)
    )
    sections = {
        "Types": _format_column_types(base),
        "Sample rows": [row_json for (row_json,) in samples.collect()],
    }
    _write_metrics_report(Workspace(spark, out_dir), "inspect_base", metrics, sections)
    return metrics


def inspect_training_table(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Profile the static mart's shape, column classes, class balance and highest null counts."""
    stages = Stages(spark, data_dir, out_dir)
    mart = stages.mart(STATIC_MART).frame()
    column_classes = [column_class(field.dataType) for field in mart.schema]
    class_names = (NUMERIC, BOOLEAN, CATEGORICAL)
    class_counts = [
        ("class", name, column_classes.count(name), None) for name in class_names
    ]
    profile = profiling.profile_labelled_table(mart, profiling.TOP_NULL_COLUMNS)
    metrics = pin(
        profile.unionByName(small_frame(spark, class_counts, _METRICS_SCHEMA))
    )
    sections = {"First columns": mart.columns[:MAX_LISTED_COLUMNS]}
    _write_metrics_report(stages.workspace, "inspect_training_table", metrics, sections)
    return metrics


def inspect_static(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Profile each static file's shape, distinct cases and nulls, writing one report per file."""
    profile = _inspect_files(
        spark, data_dir, out_dir, "inspect_static", ["case_static"]
    )
    return profile.drop(TABLE, "distinct_group1", "distinct_group2")


def inspect_applicant_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tables: Sequence[str] = APPLICANT_TABLES,
) -> DataFrame:
    """Profile and report the shape, keys and nulls of each person and previous-application file."""
    return _inspect_files(spark, data_dir, out_dir, "inspect_applicant_history", tables)


def inspect_applprev_details(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Profile and report the shape, keys and nulls of the previous-application detail records."""
    return _inspect_files(
        spark, data_dir, out_dir, "inspect_applprev_details", ["applprev_2"]
    )


def inspect_bureau_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Profile and report each bureau file's shape, keys and nulls. Missing tables are skipped."""
    return _inspect_files(
        spark, data_dir, out_dir, "inspect_bureau_files", BUREAU_TABLES
    )


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training column's null ratio and whether it is dropped for exceeding 95%."""
    return Stages(spark, data_dir).sparse_column_report()


def profile_feature_mart(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count nulls, non-finite values and zeros in every column of the final mart."""
    return profiling.value_profile(
        Stages(spark, data_dir, out_dir).mart(FINAL_MART).frame()
    )


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history table for duplicate keys, max rows per case and cases spanning files."""
    return _summarize_tables(
        Inputs(spark, data_dir).read_all(HISTORY_TABLES), profiling.key_audit
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and keys per history table, as a quick check that shuffles no rows."""
    return _summarize_tables(
        Inputs(spark, data_dir).read_all(HISTORY_TABLES), profiling.key_estimates
    )


def _summarize_tables(
    tables: dict[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    summaries = (
        summarize(df).select(F.lit(name).alias(TABLE), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _inspect_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    report: str,
    wanted: Sequence[str],
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    available_tables = [name for name in wanted if inputs.has(name)]
    for name in sorted(set(wanted) - set(available_tables)):
        log.warning("skipping %s, which is not in %s", name, data_dir)
    if not available_tables:
        raise DataError(f"{data_dir} has none of: {', '.join(wanted)}")
    tables = inputs.read_all(available_tables)
    profile = pin(_summarize_tables(tables, profiling.file_profile))
    Workspace(spark, out_dir).write_text(
        report, _build_file_reports(tables, profile), per=[TABLE, CHUNK]
    )
    return profile.drop("sample_rows")


def _build_file_reports(tables: dict[str, DataFrame], profile: DataFrame) -> DataFrame:
    """Build one text report per file from its profile and sample rows."""
    types_per_table = constant_array(
        map(_format_column_types, tables.values()), "array<string>"
    )
    type_lines = F.map_from_arrays(constant_array(tables, "string"), types_per_table)[
        F.col(TABLE)
    ]
    shape_columns = ["row_count", "column_count"]
    key_count_columns = ["distinct_cases", "distinct_group1", "distinct_group2"]
    null_line = F.format_string("%s: %d (%.4f)", "feature", "null_count", "null_ratio")
    ranked_nulls = F.array_sort(
        F.collect_list(F.struct("null_rank", null_line.alias("line")))
    )
    grouped_by_file = profile.groupBy(
        TABLE, CHUNK, *shape_columns, *key_count_columns, "sample_rows"
    )

    def format_metrics(names: list[str]) -> Column:
        return F.expr(array_of(f"'{name}: ' || {name}" for name in names))

    report_text = F.concat_ws(
        "\n",
        F.format_string("%s, file %d\n", TABLE, CHUNK),
        _format_section("Shape", format_metrics(shape_columns)),
        _format_section("Keys", format_metrics(key_count_columns)),
        _format_section("Types", type_lines),
        _format_section("Sample rows", F.col("sample_rows")),
        _format_section("Missing values", F.col("missing")),
    )
    return grouped_by_file.agg(ranked_nulls["line"].alias("missing")).select(
        TABLE, CHUNK, report_text.alias("report")
    )


def _write_metrics_report(
    workspace: Workspace, name: str, metrics: DataFrame, sections: dict[str, list[str]]
) -> None:
    ratio_text = F.when(F.col("ratio").isNotNull(), F.format_string("(%.4f)", "ratio"))
    metric_line = F.concat_ws(
        " ", F.format_string("%s, %s: %d", "section", "item", "n"), ratio_text
    )
    report_text = F.concat_ws(
        "\n",
        _format_section("Figures", F.array_sort(F.collect_list(metric_line))),
        *(
            _format_section(title, constant_array(lines, "string"))
            for title, lines in sections.items()
        ),
    )
    workspace.write_text(name, metrics.agg(report_text.alias("report")))


def _format_section(title: str, lines: Column) -> Column:
    return F.concat(F.concat_ws("\n  ", F.lit(title), lines), F.lit("\n"))


def _format_column_types(df: DataFrame) -> list[str]:
    return [f"{name}: {data_type}" for name, data_type in df.dtypes if name != CHUNK]
