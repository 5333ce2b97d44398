"""Resumable end-to-end pipeline from raw inputs to stock recommendations.

    panel -> features -> [model] -> forecast -> plan -> recommendations

Each stage writes its output for the next stage to read. A stage is complete only once its
completion marker is written, which happens last. The marker records the stage's settings and the
upstream run ID, so changing a cost rate reruns only the plan and its downstream stages.
"""

import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from shelfcast import defaults
from shelfcast.functions.stock import DEFAULT_COST_RATES, Costs
from shelfcast.models.base import get_estimator_params
from shelfcast.plans import stages
from shelfcast.sources import files
from shelfcast.sources.parquet import read_table
from shelfcast.sources.tables import RawInputs

COMPLETION_MARKER = "_FINISHED.json"

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    path: str
    write: Callable[[str], object]
    settings: object = None


def _input_fingerprint(inputs: RawInputs) -> str:
    """Return a fingerprint that changes whenever an input file is added, removed or replaced.

    Changes to an input that is not file-backed cannot be detected, so in that case every call
    returns a new fingerprint.
    """
    input_files = [sorted(df.inputFiles()) for df in inputs]
    if not all(input_files):
        return uuid.uuid4().hex
    return files.fingerprint(
        inputs.sales.sparkSession, [path for paths in input_files for path in paths]
    )


def _run_stage_if_stale(spark: SparkSession, stage: _Stage, upstream_id: str) -> str:
    """Run a stage unless its completion marker is up to date, and return its current run ID."""
    expected = {"settings": repr(stage.settings), "upstream": upstream_id}
    marker_path = f"{stage.path}/{COMPLETION_MARKER}"
    if files.exists(spark, marker_path):
        marker = files.read_record(spark, marker_path)
        if expected.items() <= marker.items():
            log.info("Keeping %s", stage.path)
            return marker["run"]
    log.info("Writing %s", stage.path)
    stage.write(stage.path)
    run_id = uuid.uuid4().hex
    files.write_record_atomically(spark, marker_path, {**expected, "run": run_id})
    return run_id


def run_pipeline(
    inputs: RawInputs,
    folder: str,
    state: str | None = defaults.STATE,
    costs: Costs = DEFAULT_COST_RATES,
    estimator: Estimator | None = None,
    models_folder: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Run any missing or stale stages under ``folder`` and return the recommendations.

    An empty ``state`` means all states. With an ``estimator``, a model is fitted on the rows
    before the holdout, saved under ``models_folder`` and reloaded for scoring. Without one,
    the forecast is the 7-day rolling mean. ``keep`` lists extra plan columns to include in the
    recommendations.

    Inputs are fingerprinted by the name, size and modification time of their files. If any input
    is not file-backed, all stages rerun. Transformations are not part of the fingerprint, so use
    another ``folder`` to run on the same files with different filters or preprocessing.
    """
    spark = inputs.sales.sparkSession
    panel_path, features_path, forecast_path, plan_path, output_path = (
        f"{folder}/{name}"
        for name in ("panel", "features", "forecast", "plan", "recommendations")
    )
    pipeline = [
        _Stage(
            panel_path, partial(stages.write_panel, inputs, state=state), state or None
        ),
        _Stage(features_path, partial(stages.write_features, spark, panel_path)),
    ]
    model_path = None
    if estimator is not None:
        model_path = f"{models_folder or folder}/model"
        write_model = partial(
            stages.write_model, spark, features_path, estimator=estimator
        )
        pipeline.append(
            _Stage(model_path, write_model, get_estimator_params(estimator))
        )
    pipeline += [
        _Stage(
            forecast_path,
            partial(stages.write_forecast, spark, features_path, model_path),
        ),
        _Stage(
            plan_path,
            partial(stages.write_plan, spark, forecast_path, costs=costs),
            costs,
        ),
        _Stage(
            output_path,
            partial(stages.write_recommendations, spark, plan_path, keep=keep),
            keep,
        ),
    ]

    upstream_id = _input_fingerprint(inputs)
    for stage in pipeline:
        upstream_id = _run_stage_if_stale(spark, stage, upstream_id)
    return read_table(spark, output_path, "the recommendations")
