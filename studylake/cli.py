"""Load, query and export a store of study documents."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from studylake.analytics.dashboard import panels
from studylake.catalog import JOBS
from studylake.history.versions import latest_versions, versions_of
from studylake.ingest import rehash
from studylake.ingest.deliveries import load_deliveries
from studylake.ingest.document_files import load_document_files
from studylake.ingest.failures import explain_failures, record_failures
from studylake.ingest.page_loads import load_pages, run_totals
from studylake.ingest.runs import with_caps
from studylake.ingest.store import RawStore
from studylake.plans import refresh
from studylake.plans.releases import Releases
from studylake.plans.retention import apply_retention
from studylake.plans.sql_access import SqlFileError, run_files, run_query
from studylake.session import build_session
from studylake.sources import inputs, page_files
from studylake.staging import export, relations
from studylake.staging.field_table import FieldTable
from studylake.streaming import ingestion

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. The exit code is 1 if an ingestion run failed, 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("studylake").setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(args.master), args) or 0
    except (inputs.MissingTable, SqlFileError) as error:
        print(error, file=sys.stderr)
        return 2


def _ingest(spark: SparkSession, args: Arguments) -> int:
    """Store the new documents of landed API pages, and explain each run that failed."""
    store = _open_store(spark, args)
    landed_inputs = _read_landed_inputs(spark, args)
    load = load_pages(store, *landed_inputs, args.instalments)
    totals = run_totals(load.report()).first()
    _print_counts(totals.asDict())
    failures_df = record_failures(
        explain_failures(load.outcomes, *landed_inputs), store.failure_report
    )
    for run in failures_df.orderBy("run_id").toLocalIterator():
        status = "" if run.http_status is None else f" (HTTP {run.http_status})"
        print(f"run {run.run_id}: page {run.failed_page} {run.cause}{status}")
    return 1 if totals.errors else 0


def _append(spark: SparkSession, args: Arguments) -> None:
    """Store the new documents among single deliveries, or in files with one document per line."""
    store = _open_store(spark, args)
    if args.documents:
        _print_counts(
            load_document_files(store, args.documents, args.source, args.time).totals()
        )
    else:
        load = load_deliveries(store, inputs.STUDY_FEED.read(spark, args.data))
        _print_counts(load.totals().first().asDict())


def _retain(spark: SparkSession, args: Arguments) -> None:
    """Move the versions that were superseded before a cutoff to the store's archive."""
    _print_counts({"archived": apply_retention(_open_store(spark, args), args.cutoff)})


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Store the five analytics as a release, and compare it with the release before."""
    releases = Releases(spark, args.target)
    releases.publish(args.name, _read_raw(spark, args))
    names = releases.names()
    if release_index := names.index(args.name):
        _write_or_show(releases.compare(names[release_index - 1], args.name), args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Ingest pages, replace the staging views and validate the analytics."""
    _write_or_show(
        refresh.refresh(_open_store(spark, args), *_read_landed_inputs(spark, args)),
        args,
    )


def _stream_pages(spark: SparkSession, args: Arguments) -> None:
    """Store the pages that have landed since the last call, then validate the analytics."""
    store = _open_store(spark, args)
    runs_df = inputs.INGEST_RUNS.read(spark, args.data)
    ingestion.ingest_page_stream(
        inputs.API_PAGES.stream(spark, args.data), runs_df, store, args.state
    )
    _write_or_show(refresh.validate_store(store), args)


def _stream_feed(spark: SparkSession, args: Arguments) -> None:
    """Store the deliveries that have landed since the last call."""
    feed_df = inputs.STUDY_FEED.stream(spark, args.data)
    ingestion.ingest_feed_stream(feed_df, _open_store(spark, args), args.state)


def _import(spark: SparkSession, args: Arguments) -> None:
    """Copy a raw table from elsewhere into a new store, with verified hashes."""
    source_df = inputs.RAW_STUDIES.read(spark, args.data)
    corrections_df = rehash.import_table(source_df, _open_store(spark, args))
    _print_counts(rehash.count_corrections(corrections_df).first().asDict())


def _tables(spark: SparkSession, args: Arguments) -> None:
    """List the relations that can be queried, with their columns and sizes."""
    _write_or_show(
        relations.describe_views(
            spark, relations.register_views(_read_raw(spark, args))
        ),
        args,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL, a file of it, or one of the five analytics by name, over the store."""
    if args.file:
        _write_or_show(
            run_files(_read_raw(spark, args), args.file, args.views, dict(args.param)),
            args,
        )
    else:
        _write_or_show(
            run_query(_read_raw(spark, args), args.query, dict(args.param)), args
        )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the headline figures and the five charts."""
    store = _open_store(spark, args)
    if args.field_table:
        _write_or_show(panels(FieldTable(spark, args.field_table).follow(store)), args)
    else:
        _write_or_show(refresh.refresh_dashboard(store.read()), args)


def _versions(spark: SparkSession, args: Arguments) -> None:
    """Show the stored versions of one study, newest first."""
    get_versions = latest_versions if args.latest else versions_of
    _write_or_show(get_versions(_read_raw(spark, args), args.key), args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write the staging relations as Parquet, partitioned by ingestion year and month."""
    export.export_staging(_read_raw(spark, args), args.target, args.month)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run any job by name over the tables of a data folder."""
    _write_or_show(JOBS[args.job](spark, args.data, **dict(args.set)), args)


def _open_store(spark: SparkSession, args: Arguments) -> RawStore:
    return RawStore(spark, args.store, args.base)


def _read_raw(spark: SparkSession, args: Arguments) -> DataFrame:
    return _open_store(spark, args).read()


def _read_landed_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    if args.page_files:
        pages_df = page_files.read_page_files(spark, args.page_files)
        runs_df = page_files.infer_runs(pages_df, args.source)
    else:
        pages_df = inputs.API_PAGES.read(spark, args.data)
        runs_df = inputs.INGEST_RUNS.read(spark, args.data)
    return pages_df, with_caps(runs_df, args.max_studies, args.max_pages)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=80)


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count}")


def _parse_name_value(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parse_year_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    store_opts, data_opts, ingest_opts, state_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store_opts.add_argument("--store", required=True, help="folder of the raw table")
    store_opts.add_argument(
        "--base", help="read-only raw table that the store starts from"
    )
    data_opts.add_argument("--data", required=True, help="folder of the input tables")
    page_input_group = ingest_opts.add_mutually_exclusive_group(required=True)
    page_input_group.add_argument(
        "--data", help="folder with the api_pages and ingest_runs tables"
    )
    page_input_group.add_argument(
        "--page-files", help="folder of run-<id>/page-<number>.json files"
    )
    ingest_opts.add_argument(
        "--source", default=page_files.DEFAULT_SOURCE, help="source of page files"
    )
    ingest_opts.add_argument(
        "--max-studies", type=int, help="most records to accept from each run"
    )
    ingest_opts.add_argument(
        "--max-pages", type=int, help="most pages to accept from each run"
    )
    state_opts.add_argument(
        "--state", required=True, help="folder where the stream keeps its progress"
    )
    output_opts.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=100, help="rows to show without --output"
    )
    name_value_kwargs = dict(
        action="append", default=[], type=_parse_name_value, metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="studylake", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parent_parsers: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest, store_opts, ingest_opts)
    ingest_parser.add_argument(
        "--instalments", type=int, default=1, help="commits to split the load into"
    )
    append_parser = add_command("append", _append, store_opts)
    append_input_group = append_parser.add_mutually_exclusive_group(required=True)
    append_input_group.add_argument("--data", help="folder with the study_feed table")
    append_input_group.add_argument(
        "--documents", help="file, folder or pattern with a document on each line"
    )
    append_parser.add_argument(
        "--source", default=page_files.DEFAULT_SOURCE, help="source of --documents"
    )
    append_parser.add_argument(
        "--time", type=datetime.fromisoformat, help="their UTC time, if not now"
    )
    retain_parser = add_command("retain", _retain, store_opts)
    retain_parser.add_argument(
        "--cutoff", required=True, type=datetime.fromisoformat, help="a UTC time"
    )
    publish_parser = add_command("publish", _publish, store_opts, output_opts)
    publish_parser.add_argument(
        "name", help="the release's name; publishing it again changes nothing"
    )
    publish_parser.add_argument(
        "--target", required=True, help="folder of the releases"
    )
    add_command("refresh", _refresh, store_opts, ingest_opts, output_opts)
    add_command(
        "stream-pages", _stream_pages, store_opts, data_opts, state_opts, output_opts
    )
    add_command("stream-feed", _stream_feed, store_opts, data_opts, state_opts)
    add_command("import", _import, store_opts, data_opts)
    add_command("tables", _tables, store_opts, output_opts)
    sql_parser = add_command("sql", _sql, store_opts, output_opts)
    query_group = sql_parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument("query", nargs="?")
    query_group.add_argument(
        "--file", type=Path, help="local file that holds the query"
    )
    sql_parser.add_argument(
        "--views", type=Path, help="local folder of .sql files to run before --file"
    )
    sql_parser.add_argument(
        "--param", **name_value_kwargs, help="the value of a :NAME marker"
    )
    dashboard_parser = add_command("dashboard", _dashboard, store_opts, output_opts)
    dashboard_parser.add_argument(
        "--field-table", help="folder that keeps parsed fields between calls"
    )
    versions_parser = add_command("versions", _versions, store_opts, output_opts)
    versions_parser.add_argument("key")
    versions_parser.add_argument(
        "--latest", action="store_true", help="only the newest version"
    )
    export_parser = add_command("export", _export, store_opts)
    export_parser.add_argument(
        "--target", required=True, help="folder of the four data sets"
    )
    export_parser.add_argument(
        "--month", type=_parse_year_month, help="only this month, as YYYY-MM"
    )
    run_parser = add_command("run", _run, data_opts, output_opts)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    run_parser.add_argument("--set", **name_value_kwargs, help="a parameter of the job")
    return parser
