"""Keyword analytics over event listings: export crawls, build rankings and look them up."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from placelex import catalog
from placelex.operators.ranking import DISPLAY_LIMIT
from placelex.plans.crawl.export import export_crawl
from placelex.plans.dashboard.refresh import Dashboard, refresh_dashboard
from placelex.plans.listings.loading import load_event_csv
from placelex.plans.rankings import counted, weighted
from placelex.plans.words import Field
from placelex.session import build_session
from placelex.sinks.tables import write_table
from placelex.sources.csv_files import read_events
from placelex.sources.stop_list import read_stop_list

RANKING_JOBS = {
    "two-way": counted.store_two_way_counts,
    "documents": counted.store_word_documents,
    "reversed": counted.store_reversed_lists,
    "word-cities": counted.store_word_cities,
    "weighted": weighted.store_weighted_rankings,
    "names": weighted.store_name_rankings,
}


def export(options: argparse.Namespace) -> None:
    """Turn the raw responses of a crawl into the flat event CSV."""
    export_crawl(
        build_session(),
        options.cities,
        options.responses,
        options.output,
        options.format,
    )


def load(options: argparse.Namespace) -> None:
    """Load event CSV files into a typed table, setting malformed records aside."""
    _load_and_report(options.files, options.output)


def rank(options: argparse.Namespace) -> None:
    """Build and store one kind of ranking from flat events; CSV files are loaded first."""
    if options.fields and options.kind != "weighted":
        sys.exit("--field applies to the weighted ranking only")
    spark = build_session()
    if options.format == "csv":
        events = _load_and_report(options.events, options.output)
    else:
        events = read_events(spark, options.events)
    stops = read_stop_list(spark, options.stop_list)
    weights = {"fields": options.fields} if options.fields else {}
    RANKING_JOBS[options.kind](events, stops, options.output, **weights)


def refresh(options: argparse.Namespace) -> None:
    """Run the whole chain from raw responses and publish the dashboard's next release."""
    spark = build_session()
    stops = read_stop_list(spark, options.stop_list)
    refresh_dashboard(
        spark, options.cities, options.responses, stops, options.output, options.format
    )


def lookup(options: argparse.Namespace) -> None:
    """Print a city's leading words, a word's leading cities or a city's document."""
    try:
        dashboard = Dashboard(build_session(), options.published)
    except FileNotFoundError as problem:
        sys.exit(str(problem))
    if options.what == "document":
        _print_json(dashboard.document(options.term))
    else:
        leaders = (
            dashboard.top_words if options.what == "words" else dashboard.top_cities
        )
        _print_json(leaders(options.term, options.limit))


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on a folder of input tables."""
    for name, job in sorted(catalog.jobs().items()):
        print(f"{name:40}{catalog.get_job_description(job)}")


def run(options: argparse.Namespace) -> None:
    """Run one of those jobs and store what it returns as the table "result"."""
    job = catalog.jobs().get(options.job)
    if job is None:
        sys.exit(f"there is no job called {options.job!r}; 'placelex jobs' lists them")
    given = dict(options.parameters)
    accepted = catalog.parameters(job)
    if unknown := set(given) - set(accepted):
        sys.exit(f"{options.job} has no parameter {', '.join(sorted(unknown))}")
    if "output" in accepted:
        given["output"] = options.output
    write_table(job(build_session(), options.tables, **given), options.output, "result")


def _load_and_report(folder: str, output: str) -> DataFrame:
    good, bad = load_event_csv(build_session(), folder, output)
    print(f"{good.count()} records loaded, {bad.count()} quarantined")
    return good


def _print_json(answer: DataFrame) -> None:
    for (line,) in answer.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _field(text: str) -> Field:
    try:
        name, weight, *limit = text.split(":", 2)
        return Field(name, float(weight), *map(int, limit))
    except ValueError as problem:
        raise argparse.ArgumentTypeError(f"{text!r}: {problem}") from problem


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("placelex", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = action.__doc__
        added = commands.add_parser(
            action.__name__, help=about, description=about, parents=shared
        )
        added.set_defaults(action=action)
        return added

    output, stops, crawl = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    output.add_argument("--output", required=True, help="folder for the results")
    stops.add_argument(
        "--stop-list", help="text file, one entry per line (default: English)"
    )
    crawl.add_argument(
        "--cities", required=True, help="CSV of city and state, without a header"
    )
    crawl.add_argument("--responses", required=True, help="folder of landed responses")
    crawl.add_argument("--format", choices=["parquet", "json"], default="parquet")

    command(export, crawl, output)
    command(refresh, crawl, stops, output)
    command(load, output).add_argument(
        "--files", required=True, help="folder of CSV exports"
    )

    ranking = command(rank, stops, output)
    ranking.add_argument("kind", choices=RANKING_JOBS)
    ranking.add_argument(
        "--events", required=True, help="Parquet table or CSV files with a header"
    )
    ranking.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    ranking.add_argument(
        "--field",
        dest="fields",
        action="append",
        type=_field,
        metavar="COLUMN:WEIGHT[:PHRASES]",
        help="a text column to use, once for each (default: event_name:2 group_name:1.5 "
        "description:1:5)",
    )

    asking = command(lookup)
    asking.add_argument("what", choices=["words", "cities", "document"])
    asking.add_argument("term", help="the city, or for 'cities' the word")
    asking.add_argument(
        "--published", required=True, help="the output folder of 'refresh'"
    )
    asking.add_argument(
        "--limit", type=int, default=DISPLAY_LIMIT, help="entries to show"
    )

    command(jobs)
    running = command(run, output)
    running.add_argument("job")
    running.add_argument(
        "--tables", required=True, help="folder of NAME.parquet input tables"
    )
    running.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job's function, as text or JSON",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.action(options)
