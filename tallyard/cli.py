"""Command-line interface: ``python -m tallyard <job> --help``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from tallyard.jobs.deliveries import apply_deliveries, load_deliveries
from tallyard.jobs.demographics import (
    chart_national_groups,
    chart_state_population,
    count_state_groups,
)
from tallyard.jobs.identities import validate_identities
from tallyard.jobs.payments import export_payments, report_payments, review_years
from tallyard.jobs.people import (
    apply_person_files,
    export_people,
    invent_people,
    list_birth_dates,
    load_person_files,
    store_people,
    summarise_people,
)
from tallyard.jobs.rehearsal import generate_and_store_people
from tallyard.jobs.roadworks import (
    clean_roadworks,
    match_named_cities,
    match_nearest_cities,
)
from tallyard.models import additive, centres, segments
from tallyard.models.duration import predict_durations
from tallyard.models.fraud import score_fraud
from tallyard.plans import (
    crosschecks,
    deliveries,
    demographics,
    histories,
    identities,
    payments,
    people,
    roadworks,
)
from tallyard.session import build_session
from tallyard.streaming.cards import track_card_runs, track_card_trends
from tallyard.streaming.feed import Feed, await_all
from tallyard.streaming.identities import screen_identities
from tallyard.streaming.payments import (
    land_payments,
    track_fraud_rates,
    track_state_years,
    track_top_frauds,
)
from tallyard.streaming.people import file_people_by_city
from tallyard.streaming.roadworks import track_city_totals

JOBS = (
    report_payments,
    review_years,
    export_payments,
    load_deliveries,
    apply_deliveries,
    score_fraud,
    count_state_groups,
    chart_state_population,
    chart_national_groups,
    clean_roadworks,
    match_named_cities,
    match_nearest_cities,
    predict_durations,
    validate_identities,
    list_birth_dates,
    summarise_people,
    load_person_files,
    export_people,
    store_people,
    apply_person_files,
    invent_people,
    generate_and_store_people,
    land_payments,
    track_state_years,
    track_fraud_rates,
    track_top_frauds,
    track_card_trends,
    track_card_runs,
    track_city_totals,
    screen_identities,
    file_people_by_city,
)

ANALYSIS_MODULES = (
    payments,
    deliveries,
    demographics,
    roadworks,
    identities,
    people,
    crosschecks,
    histories,
    additive,
    centres,
    segments,
)

_ARG_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    Sequence[int]: lambda numbers: [int(number) for number in numbers.split(",")],
}


def _get_job_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    """Yield the job's parameters, skipping the session and expanding a ``Feed`` into its fields."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.annotation is Feed:
            yield from inspect.signature(Feed).parameters.values()
        else:
            yield parameter


def discover_analyses() -> list[Callable]:
    """Return the public functions in ``ANALYSIS_MODULES`` that take ``(spark, data_dir, ...)``."""
    return [
        function
        for module in ANALYSIS_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one per analysis under ``analyse``."""
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Run a job or an analysis."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_subcommand(subparsers, job)

    analyse = subparsers.add_parser(
        "analyse", help="Run an analysis on a folder of Parquet tables."
    )
    analysis_subparsers = analyse.add_subparsers(required=True, metavar="analysis")
    for analysis in discover_analyses():
        _add_subcommand(analysis_subparsers, analysis).add_argument(
            "--save", help="write the result as Parquet"
        )
    return parser


def _add_subcommand(subparsers, job: Callable) -> argparse.ArgumentParser:
    doc = inspect.getdoc(job).replace("``", "")
    summary = doc.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=doc
    )
    command.set_defaults(job=job)
    for param in _get_job_parameters(job):
        flag = "--" + param.name.replace("_", "-")
        arg_type = _ARG_PARSERS.get(param.annotation, str)
        if param.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif param.default is param.empty:
            command.add_argument(flag, type=arg_type, required=True)
        else:
            help_text = "optional" if param.default is None else "default: %(default)s"
            command.add_argument(
                flag, type=arg_type, default=param.default, help=help_text
            )
    if not _takes_feed(job):
        command.add_argument(
            "--show", type=int, metavar="ROWS", help="print the first rows"
        )
    return command


def _takes_feed(job: Callable) -> bool:
    return "feed" in inspect.signature(job).parameters


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job or analysis selected by ``argv``, awaiting termination for streaming jobs."""
    _parse_and_run(build_parser(), argv)


def run_job(
    program: str, jobs: Sequence[Callable], argv: Sequence[str] | None = None
) -> None:
    """Build a CLI for a custom list of jobs and run the one selected by ``argv``."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        _add_subcommand(subparsers, job)
    _parse_and_run(parser, argv)


def _parse_and_run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(argv))
    if "save" in options and not (options["show"] or options["save"]):
        parser.error("an analysis needs --show or --save")
    job, rows_to_show, save_path = (
        options.pop(name, None) for name in ("job", "show", "save")
    )
    if _takes_feed(job):
        options["feed"] = Feed(
            **{field.name: options.pop(field.name) for field in fields(Feed)}
        )

    result = job(build_session(f"tallyard {job.__name__}"), **options)
    if _takes_feed(job):
        await_all(result if isinstance(result, list) else [result])
    if save_path:
        result.write.parquet(save_path)
    if rows_to_show:
        tables = {job.__name__: result} if isinstance(result, DataFrame) else result
        for name, df in tables.items():
            print(name)
            df.show(rows_to_show, truncate=False)
