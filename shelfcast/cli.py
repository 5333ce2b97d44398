"""The command line: run the chain, score new days, look up an answer, load files or run a job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast import defaults
from shelfcast.columns import SERIES
from shelfcast.functions.stock import Costs
from shelfcast.models.boosting import BoostedTrees, scoring_model
from shelfcast.models.forest import RandomForest
from shelfcast.models.neural import NeuralNetwork
from shelfcast.operators.recommendations import as_responses, one_series
from shelfcast.plans.chain import run_chain
from shelfcast.plans.intake import load_exports
from shelfcast.queries import demand, feeds, forecasts, panel, quality, stock, streams
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.raw_csv import SALES_FILE, read_raw_csv
from shelfcast.sources.text_lines import read_numbered_lines

FORECASTERS = {
    "trailing-mean": lambda: None,
    "boosted-small": scoring_model,
    "boosted": BoostedTrees,
    "forest": RandomForest,
    "neural": NeuralNetwork,
}


def ready_made_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of :mod:`shelfcast.queries`, by name."""
    return {
        name: job
        for module in (panel, quality, feeds, demand, forecasts, stock, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _session() -> SparkSession:
    return SparkSession.builder.appName("shelfcast").getOrCreate()


def _chain(options: argparse.Namespace) -> int:
    recommendations = run_chain(
        read_raw_csv(_session(), options.raw_folder, options.sales_file),
        options.folder,
        state=options.state,
        costs=Costs(options.holding_cost_rate, options.lost_margin_rate),
        estimator=FORECASTERS[options.forecaster](),
        models_folder=options.models_folder,
    )
    print(
        f"{recommendations.count()} recommendations are in {options.folder}/recommendations"
    )
    return 0


def _score(options: argparse.Namespace) -> int:
    folders = options.data_dir, options.registry_folder, options.folder
    rates = options.holding_cost_rate, options.lost_margin_rate
    plan = forecasts.score_new_days(_session(), *folders, *rates)
    print(f"{plan.count()} planned days are in {options.folder}/plan")
    return 0


def _lookup(options: argparse.Namespace) -> int:
    stored = read_table(
        _session(), f"{options.folder}/recommendations", "recommendations", SERIES
    )
    answer = as_responses(one_series(stored, options.store_id, options.item_id)).first()
    if answer is None:
        print(
            f"No recommendation for {options.item_id} in {options.store_id}.",
            file=sys.stderr,
        )
        return 1
    print(json.dumps(answer.asDict(recursive=True), indent=2))
    return 0


def _load_exports(options: argparse.Namespace) -> int:
    intake = load_exports(
        read_numbered_lines(_session(), options.export_folder), options.folder
    )
    print(
        f"{intake.accepted.count()} rows loaded, {intake.quarantined.count()} lines set aside"
    )
    return 0


def _job_settings(job: Callable, assignments: Sequence[str]) -> dict:
    """Keyword arguments from ``name=value`` texts. Numbers and flags are written as in JSON."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    known = {parameter.name: parameter.default for parameter in parameters}
    settings = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in known:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has {list(known)}."
            )
        settings[name] = (
            json.loads(value) if isinstance(known[name], int | float) else value
        )
    return settings


def _job(options: argparse.Namespace) -> int:
    job = ready_made_jobs()[options.name]
    result = job(_session(), options.data_dir, **_job_settings(job, options.set))
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=False)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in ready_made_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True)
    rates = argparse.ArgumentParser(add_help=False)
    rates.add_argument(
        "--holding-cost-rate", type=float, default=defaults.HOLDING_COST_RATE
    )
    rates.add_argument(
        "--lost-margin-rate", type=float, default=defaults.LOST_MARGIN_RATE
    )

    chain = commands.add_parser(
        "chain",
        parents=[rates],
        help="turn raw CSV files into recommendations; resumes",
    )
    chain.add_argument(
        "raw_folder", help="holds the sales, calendar and price CSV files"
    )
    chain.add_argument("folder", help="receives one table per stage")
    chain.add_argument("--sales-file", default=SALES_FILE)
    chain.add_argument("--state", default=defaults.STATE, help="empty for all states")
    chain.add_argument("--forecaster", choices=FORECASTERS, default="boosted-small")
    chain.add_argument(
        "--models-folder", help="receives the model; by default the stage folder"
    )
    chain.set_defaults(run=_chain)

    score = commands.add_parser(
        "score",
        parents=[rates],
        help="plan newly reported days with the promoted model",
    )
    score.add_argument(
        "data_dir", help="holds the Parquet tables, the store reports among them"
    )
    score.add_argument("registry_folder", help="holds the model versions")
    score.add_argument(
        "folder", help="receives the features, the forecast and the plan"
    )
    score.set_defaults(run=_score)

    lookup = commands.add_parser("lookup", help="print one recommendation as JSON")
    lookup.add_argument("folder", help="the stage folder of a finished chain")
    lookup.add_argument("store_id")
    lookup.add_argument("item_id")
    lookup.set_defaults(run=_lookup)

    load = commands.add_parser(
        "load", help="load franchise CSV files whose headers differ"
    )
    load.add_argument("export_folder", help="holds the wide sales files")
    load.add_argument("folder", help="receives the accepted rows and the quarantine")
    load.set_defaults(run=_load_exports)

    job = commands.add_parser(
        "job", help="run a ready-made job on a folder of Parquet tables"
    )
    job.add_argument("name", choices=ready_made_jobs(), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    job.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a setting"
    )
    job.set_defaults(run=_job)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        run=_list_jobs
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 2 for unusable input or settings."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        return options.run(options)
    except (FileNotFoundError, FileExistsError, LookupError, ValueError) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 2
