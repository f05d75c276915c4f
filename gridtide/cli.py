"""Run the forecasting jobs on a landing folder and a warehouse."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.dates import as_utc, add_days
from gridtide.jobs import (
    bootstrap,
    daily,
    dashboard,
    ingest,
    marts,
    monitoring,
    prediction,
    refresh,
    seeds,
    series,
    training,
)
from gridtide.models import releases
from gridtide.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from gridtide.models.demand_model import DemandModel
from gridtide.operators import fetching, governance, lookups, splits
from gridtide.operators.drift import DEFAULT_WINDOWS, DriftWindows
from gridtide.operators.next_day import LOOKBACK_DAYS
from gridtide.operators.revisions import REVISION_WINDOW_DAYS
from gridtide.operators.stability import PSI_THRESHOLD
from gridtide.session import build_session
from gridtide.sources.landing import FILES_PER_BATCH, Landing
from gridtide.sources.text_files import write_json
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming import features as feature_streams
from gridtide.streaming import ingest as ingest_streams
from gridtide.streaming import marts as mart_streams
from gridtide.streaming import scoring as scoring_streams

STREAMS = ("revisions", "pages", "fact", "accuracy", "features", "scoring")
TRAINING_OPTIONS = (
    "--warehouse --start --end --valid-days --mape-threshold --max-iterations"
)


def _path(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _number_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


def _date_option(help_text: str, required: bool = False) -> dict:
    return {"type": dt.date.fromisoformat, "required": required, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    "--landing": _path("folder of the landed tables"),
    "--warehouse": _path("folder of the stored tables and models"),
    "--output": _path("folder to write to"),
    "--data": _path("CSV extract to train on"),
    "--models": _path("folder in which to save the new model version"),
    "--run-log": _path("folder of the JSON run records"),
    "--model": {"help": "saved model to use instead of the current one"},
    "--from-landing": {
        "help": "read this landing folder's logs instead of the raw tables"
    },
    "--series": {
        "help": "answer for this one code instead of the requests in --landing"
    },
    "--history-rows": _number_option(
        lookups.HISTORY_ROWS, "days of history for --series"
    ),
    "--start": _date_option("first date of the range"),
    "--end": _date_option("last date of the range"),
    "--first-day": _date_option("first missed day", required=True),
    "--since": {
        "type": dt.datetime.fromisoformat,
        "required": True,
        "help": "last refresh (UTC)",
    },
    "--window-days": _number_option(
        REVISION_WINDOW_DAYS, "days to reload when there is no --start"
    ),
    "--valid-days": _number_option(splits.VALID_DAYS, "days held out for validation"),
    "--lookback-days": _number_option(LOOKBACK_DAYS, "days of history to read"),
    "--backfill-days": _number_option(splits.BACKTEST_DAYS, "days to backtest"),
    "--reference-days": _number_option(
        DEFAULT_WINDOWS.reference_days, "length of the older window"
    ),
    "--current-days": _number_option(
        DEFAULT_WINDOWS.current_days, "length of the recent window"
    ),
    "--psi-threshold": _number_option(
        PSI_THRESHOLD, "PSI above which a feature has drifted"
    ),
    "--mape-threshold": _number_option(
        governance.MAPE_THRESHOLD, "bound on the mean per-series MAPE"
    ),
    "--min-drifted": _number_option(
        governance.MIN_DRIFTED_FEATURES, "drifted features that retrain"
    ),
    "--max-iterations": _number_option(
        DEFAULT_SETTINGS.max_iterations, "most trees to grow"
    ),
    "--skip-marts": _flag_option("do not rebuild the marts afterwards"),
    "--force": _flag_option("retrain whatever the logs say"),
    "--dry-run": _flag_option("only show the decision"),
    "--interval": {
        "help": "keep running, with a batch every such interval, such as '5 minutes'"
    },
    "--files-per-batch": _number_option(
        FILES_PER_BATCH, "most files in one micro-batch"
    ),
    "version": {"help": "path of a saved model"},
    "stream": {"choices": STREAMS},
    "plan": {"help": "a function of gridtide.plans, such as accuracy.daily_accuracy"},
}


@dataclass(frozen=True)
class Call:
    """The SparkSession, parsed options and derived resources for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @property
    def registry(self) -> DataFrame:
        return self.landing.read("balancing_authorities")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def run_time(self) -> dt.datetime:
        return as_utc(self.options.run_time)

    @property
    def today(self) -> dt.date:
        return self.run_time.date()

    @property
    def model_path(self) -> str:
        return self.options.model or releases.current_model_path(
            self.warehouse, self.run_time
        )

    @property
    def settings(self) -> BoostingSettings:
        return BoostingSettings(max_iterations=self.options.max_iterations)


Command = Callable[[Call], int | None]
COMMANDS: dict[Command, list[str]] = {}


def command(options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name that accepts the given ``OPTIONS``.

    Options joined by ``|`` are mutually exclusive, and exactly one is required.
    """

    def register(function: Command) -> Command:
        COMMANDS[function] = options.split()
        return function

    return register


@command("--landing --output")
def build_seeds(call: Call) -> None:
    """Write the calendar and the series registry as CSV."""
    seeds.build_seeds(call.registry, call.options.output)


@command("--landing --warehouse --start")
def first_load(call: Call) -> None:
    """Set up a warehouse from the demand and weather feeds."""
    start = call.options.start or fetching.HISTORY_START
    bootstrap.run_initial_load(call.warehouse, call.landing, call.run_time, start)


@command("--landing --warehouse")
def import_logs(call: Call) -> None:
    """Set up a warehouse from existing logs of readings, predictions, runs and checks."""
    bootstrap.import_logs(call.warehouse, call.landing)


@command("--landing --warehouse --window-days --output")
def plan_fetches(call: Call) -> None:
    """Write today's fetch requests as JSON lines."""
    raw_dfs = call.warehouse.demand_raw.read(), call.warehouse.weather_raw.read()
    requests = fetching.build_fetch_plan(
        call.registry, *raw_dfs, call.today, call.options.window_days
    )
    write_json(requests, call.options.output)


@command("--landing --warehouse --window-days --start --end")
def ingest_demand(call: Call) -> None:
    """Load demand for the trailing window, or backfill from --start."""
    options = call.options
    pages = call.landing.read("demand_pages")
    load_range = ingest.LoadRange(options.start, options.end, options.window_days)
    ingest.ingest_demand(
        call.warehouse, pages, call.registry, call.run_time, load_range
    )


@command("--landing --warehouse --window-days --start --end --skip-marts")
def ingest_weather(call: Call) -> None:
    """Load observed weather (trailing window or backfill) and rebuild the marts."""
    options = call.options
    responses = call.landing.read("weather_responses")
    load_range = ingest.LoadRange(options.start, options.end, options.window_days)
    ingest.ingest_weather(
        call.warehouse,
        responses,
        call.registry,
        call.run_time,
        load_range,
        options.skip_marts,
    )


@command("--landing --warehouse")
def ingest_forecasts(call: Call) -> None:
    """Log temperature forecasts in their own table."""
    ingest.ingest_weather_forecasts(
        call.warehouse, call.landing.read("weather_responses")
    )


@command("--warehouse --from-landing")
def build_marts(call: Call) -> None:
    """Run a full refresh of all five marts."""
    inputs = marts.MartInputs.stored(call.warehouse)
    if call.options.from_landing:
        landing = Landing(call.spark, call.options.from_landing)
        bootstrap.import_logs(call.warehouse, landing, only=["seeds"])
        inputs = marts.MartInputs.landed(landing)
    marts.build_marts(call.warehouse, inputs)
    marts.describe_marts(marts.read_marts(call.warehouse)).show(truncate=False)


@command("--warehouse")
def check_marts(call: Call) -> int:
    """Run data quality tests on the marts; exit with status 1 if any fail."""
    results = marts.check_marts(marts.read_marts(call.warehouse)).collect()
    for mart, column, test, n_failures, passed in results:
        print(f"{'ok' if passed else 'FAILED':6} {test} {mart}.{column}: {n_failures}")
    return 0 if all(result["passed"] for result in results) else 1


@command("--landing --warehouse --since")
def refresh_fact(call: Call) -> None:
    """Incrementally refresh the demand fact table from newly ingested readings."""
    logs = call.landing.read("demand_readings"), call.landing.read("weather_readings")
    refresh.refresh_fact(call.warehouse, *logs, call.options.since).groupBy(
        "action"
    ).count().show()


@command("--landing --warehouse --since")
def refresh_features(call: Call) -> None:
    """Incrementally refresh the lag and rolling features from newly ingested demand."""
    readings = call.landing.read("demand_readings")
    if call.warehouse.demand_features.exists():
        refresh.refresh_features(call.warehouse, readings, call.options.since)
    else:
        refresh.store_features(call.warehouse, readings)


@command("--warehouse --output --start --end")
def extract(call: Call) -> None:
    """Export the training range of the demand fact table as CSV."""
    date_range = splits.resolve_training_range(
        call.today, call.options.start, call.options.end
    )
    fact = call.warehouse.fct_demand.read(*date_range)
    training.export_training_extract(fact, call.options.output, call.today, *date_range)


@command(TRAINING_OPTIONS)
def train(call: Call) -> None:
    """Train a model, log the run, and release the model if it passes the quality gate."""
    options = call.options
    training.train_and_publish(
        call.warehouse,
        call.run_time,
        options.start,
        options.end,
        options.valid_days,
        options.mape_threshold,
        call.settings,
    ).show(vertical=True, truncate=False)


@command("--data --models --run-log --valid-days --max-iterations")
def train_csv(call: Call) -> None:
    """Train on a CSV extract and print the path of the saved model."""
    options = call.options
    paths = options.data, options.models, options.run_log
    training_args = call.run_time, options.valid_days, call.settings
    print(training.train_from_csv(call.spark, *paths, *training_args))


@command("version --warehouse")
def release(call: Call) -> None:
    """Promote a saved model, bypassing the quality gate, for example to roll back."""
    DemandModel.load(call.spark, call.options.version)
    releases.release(call.warehouse, call.options.version, call.run_time)


@command("--warehouse --model --lookback-days")
def predict(call: Call) -> None:
    """Store the next day's prediction for every active series."""
    lookback = call.options.lookback_days
    fact = call.warehouse.fct_demand.read(add_days(call.today, -lookback))
    prediction.predict_next_day(
        call.warehouse, fact, call.model_path, call.today, lookback
    )


@command("--warehouse --model --backfill-days --lookback-days")
def backfill_predictions(call: Call) -> None:
    """Overwrite the most recent days of the prediction log with backtest results."""
    window_args = call.options.backfill_days, call.options.lookback_days
    fact = call.warehouse.fct_demand.read()
    prediction.backfill_predictions(call.warehouse, fact, call.model_path, *window_args)


@command("--landing --warehouse --model --output")
def score(call: Call) -> None:
    """Score the instances of the landed scoring requests."""
    requests = call.landing.read("scoring_requests")
    scored = prediction.score_requests(call.warehouse, requests, call.model_path)
    scored.write.parquet(call.options.output)


@command("--landing|--series --warehouse --model --output")
def forecast(call: Call) -> int | None:
    """Forecast for the landed requests or one series; exit with status 1 if --series is unknown."""
    if call.options.series is not None:
        return _run_series_lookup(
            call, [lookups.FORECAST_ROUTE], model_path=call.model_path
        )
    requests = call.landing.read("lookup_requests")
    fact = call.warehouse.fct_demand.read()
    responses = prediction.forecast_on_demand(
        call.warehouse, requests, fact, call.model_path
    )
    responses.write.parquet(call.options.output)


@command("--landing|--series --warehouse --history-rows --output")
def look_up(call: Call) -> int | None:
    """Look up history and accuracy for landed requests (one subfolder per route) or one series."""
    if call.options.series is not None:
        routes = [lookups.HISTORY_ROUTE, lookups.ACCURACY_ROUTE]
        return _run_series_lookup(call, routes, n_rows=call.options.history_rows)
    requests = call.landing.read("lookup_requests")
    for route, responses in dashboard.run_lookups(
        call.warehouse, requests, call.today
    ).items():
        responses.write.parquet(f"{call.options.output}/{route}")


def _run_series_lookup(call: Call, routes: list[str], **kwargs: object) -> int:
    inputs = call.warehouse.fct_demand.read(), call.warehouse.prediction_log.read()
    responses = series.look_up_series(
        *inputs, call.options.series, call.today, **kwargs
    )
    responses.filter(responses["route"].isin(routes)).write.parquet(call.options.output)
    return 1 if responses.isEmpty() else 0


@command("--warehouse --output")
def publish_dashboard(call: Call) -> None:
    """Write the dashboard feeds as JSON lines and print the output path."""
    print(dashboard.publish(call.warehouse, call.options.output, call.today))


@command("--warehouse --reference-days --current-days --psi-threshold")
def check_drift(call: Call) -> None:
    """Log and show the drift of every numeric feature."""
    windows = DriftWindows(call.options.reference_days, call.options.current_days)
    fact = call.warehouse.fct_demand.read(*windows.dates(call.today))
    monitoring.check_drift(
        call.warehouse, fact, call.run_time, windows, call.options.psi_threshold
    ).show(truncate=False)


@command(f"{TRAINING_OPTIONS} --min-drifted --force --dry-run")
def retrain(call: Call) -> None:
    """Retrain if the latest drift check or training run meets the retraining criteria."""
    options = call.options
    decision = monitoring.retrain_decision(
        call.warehouse, options.min_drifted, options.mape_threshold, options.force
    )
    decision.show(truncate=False)
    if decision.first()["retrain"] and not options.dry_run:
        train(call)


@command("--landing --warehouse --max-iterations")
def run_day(call: Call) -> None:
    """Run the five daily jobs in order, resuming where a previous attempt stopped."""
    daily.run_day(call.warehouse, call.landing, call.today, settings=call.settings)
    daily.describe_tables(call.warehouse).show(truncate=False)


@command("--landing --warehouse --first-day --end --max-iterations")
def catch_up(call: Call) -> None:
    """Replay the days missed in an outage, up to --end (default: yesterday)."""
    date_range = call.options.first_day, call.options.end or add_days(call.today, -1)
    reports = daily.catch_up(call.warehouse, call.landing, *date_range, call.settings)
    reports.orderBy("day").show(reports.count())


@command("stream --landing --warehouse --model --interval --files-per-batch")
def stream(call: Call) -> None:
    """Run a streaming job until it has caught up, or indefinitely with --interval."""
    warehouse = call.warehouse
    interval = call.options.interval

    def read_stream(name: str) -> DataFrame:
        return call.landing.stream(name, call.options.files_per_batch)

    match call.options.stream:
        case "revisions":
            job = ingest_streams.upsert_revisions
            inputs = [read_stream("demand_readings")]
        case "pages":
            job = ingest_streams.ingest_pages
            inputs = [read_stream("demand_pages"), call.registry]
        case "fact":
            job = mart_streams.refresh_fact
            inputs = [read_stream("demand_readings"), read_stream("weather_readings")]
        case "accuracy":
            job = mart_streams.refresh_accuracy
            inputs = [read_stream("demand_readings"), call.landing.predictions()]
        case "features":
            job = feature_streams.refresh_next_day_features
            inputs = [read_stream("demand_readings")]
        case _:
            job = scoring_streams.score_requests
            inputs = [read_stream("scoring_requests"), call.model_path]
    job(warehouse, *inputs, interval=interval).awaitTermination()


@command("--warehouse")
def list_superseded(call: Call) -> None:
    """Print the folders superseded by later writes; no job ever deletes them."""
    for folder in call.warehouse.superseded():
        print(folder)


@command("plan --landing --output")
def report(call: Call) -> None:
    """Write the result of a predefined plan as Parquet."""
    module, _, name = call.options.plan.partition(".")
    plan = getattr(importlib.import_module(f"gridtide.plans.{module}"), name)
    plan_kwargs = (
        {"today": call.today} if "today" in inspect.signature(plan).parameters else {}
    )
    plan(call.spark, call.options.landing, **plan_kwargs).write.parquet(
        call.options.output
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. This is the only place that reads the system clock."""
    parser = argparse.ArgumentParser(prog="gridtide", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for function, options in COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subcommand = subcommands.add_parser(name, help=help_text, description=help_text)
        subcommand.set_defaults(run=function)
        for option in options:
            if "|" in option:
                exclusive_group = subcommand.add_mutually_exclusive_group(required=True)
                for choice in option.split("|"):
                    exclusive_group.add_argument(
                        choice, **{**OPTIONS[choice], "required": False}
                    )
            else:
                subcommand.add_argument(option, **OPTIONS[option])
        subcommand.add_argument(
            "--run-time",
            type=dt.datetime.fromisoformat,
            default=dt.datetime.now(dt.UTC),
            help="the UTC date or time to run for (default now)",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    return options.run(Call(spark or build_session(), options)) or 0
