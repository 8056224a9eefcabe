"""Streaming jobs that score requests and applications as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import merging, requests
from riskmart.plans.portfolio import score_cases
from riskmart.plans.serving import SERVED_MODEL, load_model
from riskmart.plans.stages import FINAL_MART, Stages
from riskmart.schema import KEY
from riskmart.session import concurrently
from riskmart.sources.tables import Inputs
from riskmart.sources.workspace import Workspace
from riskmart.streaming import runner

CASE_STREAM = "score_cases"
CASE_SCHEMA = "case_id bigint, date_decision string, week_num int, target int"
CASE_SCORE_SCHEMA = "case_id bigint, default_probability double, risk_band string"


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each valid request exactly once and quarantine invalid ones with a rejection reason."""
    workspace = Workspace(spark, out_dir)
    responses_table = workspace.table("streamed_responses")
    rejections_table = workspace.table("streamed_rejections")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with runner.materialize_batch(batch):
            runner.append_once(responses_table, requests.responses(batch), batch_id)
            runner.append_once(rejections_table, requests.rejections(batch), batch_id)

    outcomes = request_outcomes(Inputs(spark, data_dir), model_name, files_per_batch)
    runner.run_available_now(outcomes, workspace, "score_requests", write_batch)
    return runner.read_or_empty(responses_table, requests.responses(outcomes).schema)


def stream_case_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming applications with stored features and score them.

    Category codes and the static column selection are fitted and persisted before the stream's
    first run, so a case's score doesn't depend on its batch or run. Unseen categories are treated
    as missing. Each micro-batch reads only the feature partitions that cover its cases.
    """
    stages = Stages(spark, data_dir, out_dir)
    model = load_model(stages.inputs, model_name)
    features = stages.case_features()
    scores_table = stages.workspace.table("streamed_case_scores")
    (codes, dropped_cols), _ = concurrently(
        spark, [partial(_load_or_fit_encoding, stages), features.store]
    )

    def write_batch(cases: DataFrame, batch_id: int) -> None:
        batch_features = features.table.read_near(cases).join(
            merging.case_ids(cases), KEY, "left_semi"
        )
        mart = merging.fill_history(
            merging.join_case_tables(cases, batch_features).drop(*dropped_cols),
            FINAL_MART.blocks,
        )
        runner.append_once(scores_table, score_cases(mart, codes, model), batch_id)

    case_stream = stages.inputs.stream("case_base", CASE_SCHEMA, files_per_batch)
    enriched_stream = merging.with_calendar_features(case_stream)
    runner.run_available_now(
        enriched_stream, stages.workspace, CASE_STREAM, write_batch
    )
    return runner.read_or_empty(scores_table, CASE_SCORE_SCHEMA)


def request_outcomes(
    inputs: Inputs, model_name: str, files_per_batch: int | None
) -> DataFrame:
    """Return a deduplicated stream with one outcome per request.

    Duplicates can arrive arbitrarily late, so there is no watermark and state retains every id.
    """
    request_stream = inputs.stream(
        "scoring_requests", requests.REQUEST_SCHEMA, files_per_batch
    )
    return requests.answer_once(request_stream, load_model(inputs, model_name))


def _load_or_fit_encoding(stages: Stages) -> tuple[DataFrame, list[str]]:
    """Return the case stream's category codes and dropped columns, fitted only on a fresh start."""
    codes_table = stages.workspace.table("streamed_case_codes")
    if not (
        codes_table.exists()
        and runner.checkpoint(stages.workspace, CASE_STREAM).exists()
    ):
        codes_table.replace(
            stages.category_codes().store(), dropped=stages.dropped_columns
        )
    return codes_table.read(), codes_table.notes()["dropped"]
