"""End-to-end pipeline from the raw export to the evaluation reports.

Stages exchange data only through published outputs. Each release records what it was built from, so a resumed
run skips the stages that already completed on the current input.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from servicebay.models.boosting import BoostingParams
from servicebay.models.churn import CHURN_BOOSTING
from servicebay.models.demand import DEMAND_BOOSTING
from servicebay.operators.relational import combine_summaries
from servicebay.plans import evaluation, preparation, training
from servicebay.session import run_in_parallel
from servicebay.sources.tables import fingerprint, read_raw_visits
from servicebay.sources.workspace import Release, Workspace

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Its downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class Workflow:
    """A pipeline run that reads the export at ``raw_path`` and publishes to ``workspace``."""

    workspace: Workspace
    raw_path: str
    resume: bool = False
    demand_boosting: BoostingParams = DEMAND_BOOSTING
    churn_boosting: BoostingParams = CHURN_BOOSTING
    raw_format: str | None = None

    def build_tables(self) -> tuple[Release, Release]:
        """Clean the export, and return the feature and segment releases built from it."""
        features = self._build_features()
        return features, self._segment(features)

    def run(self) -> Release:
        """Run all stages, with both training jobs and segmentation in parallel, and return the evaluation release."""
        workspace = self.workspace
        features = self._build_features()
        series = features.read("demand_series")
        customers = features.read("customer_features")
        *models, segments = run_in_parallel(
            workspace.spark,
            lambda: self._stage(
                training.DEMAND_MODEL,
                lambda: f"{features.id} {self.demand_boosting}",
                lambda source_id: training.train_demand(
                    workspace, series, self.demand_boosting, source_id
                ),
            ),
            lambda: self._stage(
                training.CHURN_MODEL,
                lambda: f"{features.id} {self.churn_boosting}",
                lambda source_id: training.train_churn(
                    workspace, customers, self.churn_boosting, source_id
                ),
            ),
            lambda: self._segment(features),
        )
        return self._stage(
            evaluation.EVALUATION,
            lambda: " ".join(release.id for release in (features, segments, *models)),
            lambda source_id: evaluation.evaluate(workspace, built_from=source_id),
        )

    def _build_features(self) -> Release:
        workspace = self.workspace
        spark = self.workspace.spark
        clean = self._stage(
            preparation.CLEAN,
            lambda: fingerprint(spark, self.raw_path),
            lambda source_id: preparation.clean(
                workspace,
                read_raw_visits(spark, self.raw_path, self.raw_format),
                source_id,
            ),
        )
        return self._stage(
            preparation.FEATURES,
            lambda: clean.id,
            lambda source_id: preparation.build_features(
                workspace, clean.read("visits"), source_id
            ),
        )

    def _segment(self, features: Release) -> Release:
        return self._stage(
            preparation.SEGMENTS,
            lambda: features.id,
            lambda source_id: preparation.segment(
                self.workspace, features.read("customer_features"), source_id
            ),
        )

    def _stage(
        self, job: str, get_source_id: Callable[[], str], run: Callable[[str], Release]
    ) -> Release:
        try:
            source_id = get_source_id()
            previous_release = self.workspace.find(job) if self.resume else None
            if (
                previous_release
                and previous_release.notes.get("built_from") == source_id
            ):
                log.info("%s: already finished on this input", job)
                return previous_release
            return run(source_id)
        except Exception as error:
            raise StageFailedError(job, error) from error


def describe_run(workspace: Workspace) -> DataFrame:
    """Return a single-row summary of the outputs published by a full pipeline run."""
    clean = workspace.latest(preparation.CLEAN)
    features = workspace.latest(preparation.FEATURES)
    segments = workspace.latest(preparation.SEGMENTS)
    reports = workspace.latest(evaluation.EVALUATION)
    row_counts = {
        "raw_rows": preparation.get_input_record_count(clean),
        "clean_rows": clean.rows_written("visits"),
        "demand_rows": features.rows_written("demand_series"),
        "customers": features.rows_written("customer_features"),
    }
    return combine_summaries(
        features.read("customer_features").agg(
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ),
            avg("churned").alias("churn_rate"),
        ),
        segments.read("revenue_concentration").select(
            "high_value_customers", "top_revenue_share"
        ),
        reports.read("demand_errors").select(
            "split_date",
            "baseline_mae",
            "mean_baseline_mae",
            col("rmse").alias("demand_rmse"),
            col("mae").alias("demand_mae"),
        ),
        reports.read("churn_quality")
        .filter(col("population") == "test")
        .select(col("auc").alias("churn_auc")),
    )
