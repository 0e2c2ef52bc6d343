"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termtide.functions.dates import DateRange, in_scope
from termtide.model import DEFAULT_TERMS, Terms, raw_schema
from termtide.plans import csv_loads, maintenance, restatements, runs, steps
from termtide.quality.checks import DataQualityError
from termtide.quality.inspection import inspect_layer
from termtide.registry import all_queries
from termtide.session import get_session
from termtide.sources import exports
from termtide.sources.datasets import SCHEMAS, waiting_snapshot_schema
from termtide.sources.warehouse import Warehouse
from termtide.streaming import pulls, searches, snapshots
from termtide.streaming.files import read_parquet_stream
from termtide.workspace import cleaning_up

logger = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 3

_LAYERS = ("raw", "staging", "final")

Job = Callable[[Warehouse, Namespace], None]

# Maps each `follow` target to its streaming job and a function that returns its input schema.
_STREAMING_JOBS = {
    "latest-ranking": (pulls.maintain_latest_ranking, raw_schema),
    "lead-alerts": (pulls.maintain_lead_alerts, raw_schema),
    "pull-monitor": (snapshots.monitor_pulls, waiting_snapshot_schema),
    "weekly-ranking": (
        searches.maintain_weekly_ranking,
        lambda _terms: SCHEMAS["search_log"],
    ),
    "closed-weeks": (
        searches.publish_closed_weeks,
        lambda _terms: SCHEMAS["search_log"],
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("termtide").setLevel(logging.INFO)

    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:26s}{query.__doc__.splitlines()[0]}")
        return 0
    with cleaning_up():
        try:
            options.run(spark or get_session(), options)
        except DataQualityError as error:
            logger.error("%s", error)
            return EXIT_CHECK_FAILED
    return 0


def _query(spark: SparkSession, options: Namespace) -> None:
    """run a query against the tables in a data directory"""
    result_df = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _follow(spark: SparkSession, options: Namespace) -> None:
    """update a table from files added since the last checkpoint"""
    (job, get_schema), terms = _STREAMING_JOBS[options.name], _terms(options)
    stream_df = read_parquet_stream(
        spark, options.folder, get_schema(terms), options.files_per_batch
    )
    job(stream_df, options.table, options.checkpoint, terms)


def _run_warehouse_job(spark: SparkSession, options: Namespace) -> None:
    table_names = (options.raw, options.staging, options.final)
    options.job(Warehouse(spark, *table_names, _terms(options)), options)


def _weekly(warehouse: Warehouse, options: Namespace) -> None:
    """load pending snapshot rows from a Parquet directory"""

    def extract() -> steps.ExtractResult:
        # Read inside the extract step so that a missing directory does not block promotion.
        reader = warehouse.spark.read.schema(waiting_snapshot_schema(warehouse.terms))
        pending_df = reader.parquet(options.folder)
        if options.new_only:
            return steps.extract_new_snapshots(warehouse, pending_df)[0]
        return steps.extract_snapshots(warehouse, pending_df)

    _run_load(warehouse, options, extract)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """load snapshot files added to a directory since the last checkpoint"""
    schema = waiting_snapshot_schema(warehouse.terms)
    pending_df = read_parquet_stream(
        warehouse.spark, options.folder, schema, options.files_per_batch
    )
    snapshots.run_available(
        warehouse, pending_df, options.checkpoint, **_get_promotion_options(options)
    )


def _csv(warehouse: Warehouse, options: Namespace) -> None:
    """load unprocessed CSV files from a directory and quarantine invalid rows"""

    def extract() -> steps.ExtractResult:
        if options.all or options.window:
            return csv_loads.extract_folder(
                warehouse, options.folder, _to_date_range(options.window)
            )
        return csv_loads.extract_new_files(warehouse, options.folder)

    _run_load(warehouse, options, extract)


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """load an export of the raw table"""

    def extract() -> steps.ExtractResult:
        spark = warehouse.spark
        terms = warehouse.terms
        window = _to_date_range(options.window)
        export_df = exports.read_export(
            spark, options.folder, options.format, terms, window
        )
        return steps.extract_pulls(warehouse, export_df)

    _run_load(warehouse, options, extract)


def _resume(warehouse: Warehouse, options: Namespace) -> None:
    """resume an interrupted run: promote and validate without extracting a new snapshot"""
    _run_load(warehouse, options, steps.ExtractResult)


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """backfill every complete week between two dates from a search log"""
    search_log_df = _read_search_log(warehouse, options)
    runs.run_backfill(
        warehouse,
        search_log_df,
        options.since,
        options.until,
        **_get_promotion_options(options),
    )


def _manual(warehouse: Warehouse, options: Namespace) -> None:
    """load date ranges, given as JSON, from a search log"""
    search_log_df = _read_search_log(warehouse, options)
    runs.run_manual(
        warehouse, search_log_df, options.requests, **_get_promotion_options(options)
    )


def _scheduled(warehouse: Warehouse, options: Namespace) -> None:
    """load the week for each scheduled request from a search log, as of the request time"""
    requests_df = warehouse.spark.read.schema(SCHEMAS["run_requests"]).parquet(
        options.requests
    )
    runs.run_scheduled(
        warehouse,
        _read_search_log(warehouse, options),
        requests_df,
        **_get_promotion_options(options),
    )


def _repull(warehouse: Warehouse, options: Namespace) -> None:
    """re-pull weeks, or date ranges given as JSON, and restate their shares and ranks"""
    windows = options.requests or DateRange(options.since or date.min, options.until)
    restatements.repull(
        warehouse, _read_search_log(warehouse, options), windows, options.pull_date
    )


def _add_terms(warehouse: Warehouse, options: Namespace) -> None:
    """add terms and restate previously loaded windows from a search log"""
    search_log_df = _read_search_log(warehouse, options)
    restatements.add_terms(
        warehouse, search_log_df, options.labels, strict=options.strict
    )


def _prepare(warehouse: Warehouse, options: Namespace) -> None:
    """insert missing keys into staging from the latest raw pulls"""
    steps.load_staging(warehouse, in_scope(_to_date_range(options.scope)))


def _transform(warehouse: Warehouse, options: Namespace) -> None:
    """rank the staging data and insert missing keys into the final table"""
    steps.load_final(warehouse, in_scope(_to_date_range(options.scope)))


def _inspect(warehouse: Warehouse, options: Namespace) -> None:
    """check stored layers for duplicate keys, incorrect totals, zero shares and invalid ranks"""
    for layer in options.layer or _LAYERS:
        inspect_layer(
            warehouse, layer, scope=_to_date_range(options.scope), strict=options.strict
        )


def _stepwise(warehouse: Warehouse, options: Namespace) -> None:
    """run prepare and transform, validating each layer as soon as it is ready"""
    runs.run_stepwise(
        warehouse, scope=_to_date_range(options.scope), strict=options.strict
    )


def _rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """drop the staging and final tables and rebuild them from raw"""
    runs.run_rebuild(warehouse, strict=options.strict)


def _check(warehouse: Warehouse, options: Namespace) -> None:
    """run the three duplicate checks"""
    runs.check_layers(
        warehouse, scope=_to_date_range(options.scope), strict=options.strict
    )


def _compact_raw(warehouse: Warehouse, _options: Namespace) -> None:
    """deduplicate the raw table, keeping the latest pull per key"""
    maintenance.compact_raw(warehouse)


def _repair_staging(warehouse: Warehouse, _options: Namespace) -> None:
    """deduplicate the staging table by key"""
    maintenance.repair_staging(warehouse)


def _merge_revisions(warehouse: Warehouse, options: Namespace) -> None:
    """update stale shares in staging and recompute ranks"""
    maintenance.merge_revisions(warehouse, _to_date_range(options.scope))


def _merge_files(warehouse: Warehouse, _options: Namespace) -> None:
    """compact the small files created by late-arriving keys in all three tables"""
    for table in warehouse.layers.values():
        maintenance.compact_small_files(table)


def _reload(warehouse: Warehouse, options: Namespace) -> None:
    """reload staging from raw for a range of start dates"""
    maintenance.reload_staging(warehouse, DateRange(options.start, options.end))


def _replay(warehouse: Warehouse, _options: Namespace) -> None:
    """rebuild the final table as if a load had run after each pull date"""
    maintenance.replay_final(warehouse)


def _history(warehouse: Warehouse, _options: Namespace) -> None:
    """write every version of each share and rank to the history table"""
    maintenance.write_history(warehouse)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """export the raw table to a CSV or Parquet directory"""
    raw_df = warehouse.raw.recovered().read()
    exports.export_snapshots(raw_df, options.folder, options.format, warehouse.terms)


def _run_load(
    warehouse: Warehouse, options: Namespace, extract: Callable[[], steps.ExtractResult]
) -> None:
    runs.run_load(warehouse, extract, **_get_promotion_options(options))


def _get_promotion_options(options: Namespace) -> dict:
    scope = _to_date_range(options.scope)
    return {
        "scope": scope,
        "incremental": options.incremental,
        "strict": options.strict,
    }


def _read_search_log(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(SCHEMAS["search_log"]).parquet(options.folder)


def _terms(options: Namespace) -> Terms:
    return Terms(options.term or DEFAULT_TERMS.labels, options.demote)


def _to_date_range(bounds: Sequence[date] | None) -> DateRange | None:
    return DateRange(*bounds) if bounds else None


def _make_option(*flags: str, **kwargs) -> ArgumentParser:
    """Wrap a single argument in a parent parser so that subcommands can share it."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(*flags, **kwargs)
    return parent_parser


def _make_flag(flag: str, help_text: str) -> ArgumentParser:
    return _make_option(flag, action="store_true", help=help_text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="termtide", description="Rank search terms by region and week."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    date_kwargs = {"type": date.fromisoformat}
    date_range_kwargs = {**date_kwargs, "nargs": 2, "metavar": ("START", "END")}
    table_kwargs = {"required": True, "metavar": "TABLE"}
    layer_args = [_make_option(f"--{layer}", **table_kwargs) for layer in _LAYERS]
    term_args = [
        _make_option(
            "--term", action="append", help="a term to compare; repeat it for each term"
        ),
        _make_option(
            "--demote",
            default=DEFAULT_TERMS.demoted.label,
            help="the term that loses ties",
        ),
    ]
    folder = _make_option("folder")
    strict = _make_flag("--strict", "fail if a check fails")
    scope = _make_option(
        "--scope", **date_range_kwargs, help="work only on these start dates"
    )
    promotion_args = [
        scope,
        _make_flag("--incremental", "skip the dates that have not changed"),
        strict,
    ]
    window = _make_option("--window", **date_range_kwargs, help="load only this window")
    file_format = _make_option("--format", choices=exports.FORMATS, default="parquet")
    streaming_args = [
        _make_option("--checkpoint", required=True, metavar="FOLDER"),
        _make_option(
            "--files-per-batch", type=int, metavar="N", help="by default all new files"
        ),
    ]

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, job: Job | None = None
    ) -> None:
        help_text = (job or handler).__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler, job=job)

    def add_job(name: str, job: Job, *parents: ArgumentParser) -> None:
        add_command(
            name, _run_warehouse_job, *layer_args, *term_args, *parents, job=job
        )

    new_only = _make_flag(
        "--new-only", "skip the regions and windows that raw already holds"
    )
    all_files = _make_flag(
        "--all", "load every file, without regard to which were taken"
    )
    until = _make_option(
        "--until", **date_kwargs, default=date.today(), help="by default today"
    )
    date_range_args = [_make_option("--since", **date_kwargs), until]
    requests = _make_option(
        "--request", action="append", dest="requests", metavar="JSON"
    )
    pull_date = _make_option("--pull-date", **date_kwargs, help="by default today")
    layer = _make_option(
        "--layer", action="append", choices=_LAYERS, help="by default all three"
    )
    add_job("weekly", _weekly, folder, new_only, *promotion_args)
    add_job("stream", _stream, folder, *streaming_args, *promotion_args)
    add_job("csv", _csv, folder, all_files, window, *promotion_args)
    add_job("import", _import, folder, file_format, window, *promotion_args)
    add_job("resume", _resume, *promotion_args)
    add_job("backfill", _backfill, folder, *date_range_args, *promotion_args)
    add_job(
        "manual",
        _manual,
        folder,
        _make_option("requests", nargs="+", metavar="JSON"),
        *promotion_args,
    )
    add_job(
        "scheduled",
        _scheduled,
        folder,
        _make_option("requests", metavar="REQUESTS"),
        *promotion_args,
    )
    add_job("repull", _repull, folder, *date_range_args, requests, pull_date)
    add_job(
        "add-terms",
        _add_terms,
        folder,
        _make_option("labels", nargs="+", metavar="TERM"),
        strict,
    )
    add_job("prepare", _prepare, scope)
    add_job("transform", _transform, scope)
    add_job("stepwise", _stepwise, scope, strict)
    add_job("rebuild", _rebuild, strict)
    add_job("check", _check, scope, strict)
    add_job("inspect", _inspect, layer, scope, strict)
    add_job("compact-raw", _compact_raw)
    add_job("repair-staging", _repair_staging)
    add_job("merge-revisions", _merge_revisions, scope)
    add_job("merge-files", _merge_files)
    add_job(
        "reload",
        _reload,
        _make_option("start", **date_kwargs),
        _make_option("end", **date_kwargs),
    )
    add_job("replay", _replay)
    add_job("history", _history)
    add_job("export", _export, folder, file_format)

    follow_args = [
        _make_option("name", choices=_STREAMING_JOBS),
        folder,
        _make_option("--table", **table_kwargs),
    ]
    add_command("follow", _follow, *follow_args, *streaming_args, *term_args)
    name = _make_option("name", choices=all_queries(), metavar="NAME")
    output = _make_option(
        "--output", help="a new Parquet folder; by default some rows are shown"
    )
    add_command("query", _query, name, _make_option("data_dir"), output)
    subparsers.add_parser("list", help="list the queries")
    return parser
