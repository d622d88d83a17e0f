"""The command line: one subcommand per job, for a scheduler or a shell to call."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from lakewright import filesystem
from lakewright.plans import medallion_batch, medallion_stream, star_schema
from lakewright.plans.erasure import erase_customers
from lakewright.plans.maintenance import maintain
from lakewright.plans.prepare_flow import Flow, refresh_view
from lakewright.queries.datasets import load_staged_extracts
from lakewright.queries.index import all_queries
from lakewright.session import build_session
from lakewright.streaming.ingest import FileLoader
from lakewright.tables import layout
from lakewright.tables.detail import describe_table
from lakewright.tables.kinds import open_table
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.usage import auto_cluster
from lakewright.tables.version_log import DEFAULT_RETENTION
from lakewright.tables.versioned import VersionedTable

Arguments = argparse.Namespace
Job = Callable[[Lakehouse, Arguments], DataFrame]


def _bronze(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Replace a bronze table by a CSV source, with audit columns."""
    return medallion_batch.load_bronze(
        lake, args.catalog, args.table, args.source, **args.options
    )


def _batch(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Run the batch sales job from CSV files to the top-five reports."""
    return medallion_batch.run(lake, args.catalog, args.source, **args.options)


def _stream(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Bring the streaming bronze, silver and gold tables up to date."""
    folders = (args.sales, args.products, args.customers)
    landings = [medallion_stream.Landing(folder, args.options) for folder in folders]
    return medallion_stream.run(lake, *landings)


def _load(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Load a folder's new files into a table that follows their columns."""
    loader = FileLoader(
        lake, args.table, args.folder, args.format, args.infer_types, **args.options
    )
    loader.catch_up()
    return loader.loaded_files()


def _flow(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Run the source, filter and output flow that a JSON file describes."""
    flow = Flow.from_config(json.loads(filesystem.read_text(lake.spark, args.config)))
    return (flow.preview(lake, args.show) if args.preview else flow.run(lake)).kept


def _star(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Load the star schema from a folder of staged extracts."""
    staged = load_staged_extracts(lake.spark, args.extracts)
    rows = star_schema.build_tables_from_extracts(staged, args.first_day, args.last_day)
    return star_schema.load(lake, args.catalog, args.schema, rows)


def _layout(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Rewrite a table's files. Without a flag, small files are compacted."""
    table = open_table(lake, args.table)
    if args.auto:
        auto_cluster(table)
    elif args.zorder:
        layout.zorder(table, args.zorder)
    elif args.cluster is not None:
        layout.cluster(table, args.cluster)
    else:
        layout.compact(table)
    return table.data_files()


def _maintain(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Compact and order a versioned table, and expire its old versions."""
    retention = timedelta(hours=args.retain_hours)
    return maintain(
        VersionedTable(lake, args.table), args.order_by, args.control_total, retention
    )


def _erase(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Erase the customers that a change feed table has deleted, from it and from other tables."""
    others = [open_table(lake, name) for name in args.tables]
    return erase_customers(open_table(lake, args.feed), others)


def _refresh(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Recompute a stored view from the definition that is kept with it."""
    return refresh_view(lake, args.view)


def _describe(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Show a table's columns, nulls, rows, files and bytes."""
    return describe_table(open_table(lake, args.table))


def _query(lake: Lakehouse, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of datasets, in a sandbox."""
    return all_queries()[args.name](lake.spark, args.data_dir)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Job, *positional: str, reads_files: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job, root=None, option=[])
        sub.add_argument("--show", type=int, default=20, help="result rows to print")
        if job is not _query:
            sub.add_argument(
                "--root", required=True, help="folder for tables and checkpoints"
            )
            sub.add_argument("--catalog", default="dev", help="such as dev or prod")
        if reads_files:
            sub.add_argument(
                "--option", action="append", help="a reader option, as NAME=VALUE"
            )
        for name in positional:
            sub.add_argument(name)
        return sub

    command(_bronze, "table", "source", reads_files=True)
    command(_batch, "source", reads_files=True)
    command(_stream, "sales", "products", "customers", reads_files=True)
    command(_flow, "config").add_argument(
        "--preview", action="store_true", help="write nothing"
    )
    command(_describe, "table")
    command(_refresh, "view")
    command(_erase, "feed").add_argument("tables", nargs="*")

    load = command(_load, "table", "folder", reads_files=True)
    load.add_argument("--format", help="by default the files' extension decides")
    load.add_argument(
        "--infer-types", action="store_true", help="rather than keep CSV as text"
    )

    star = command(_star, "schema", "extracts")
    for name in ("--first-day", "--last-day"):
        star.add_argument(
            name, required=True, type=date.fromisoformat, help="of the calendar"
        )

    method = command(_layout, "table").add_mutually_exclusive_group()
    method.add_argument(
        "--cluster", nargs="*", metavar="COLUMN", help="by default as recorded"
    )
    method.add_argument("--zorder", nargs="+", metavar="COLUMN")
    method.add_argument(
        "--auto", action="store_true", help="choose columns from the usage log"
    )

    upkeep = command(_maintain, "table")
    upkeep.add_argument("--order-by", nargs="+", required=True, metavar="COLUMN")
    upkeep.add_argument("--control-total", required=True, metavar="COLUMN")
    default_hours = DEFAULT_RETENTION / timedelta(hours=1)
    upkeep.add_argument("--retain-hours", type=float, default=default_hours)

    query = command(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the start of its result."""
    args = _parser().parse_args(argv)
    args.options = dict(option.partition("=")[::2] for option in args.option)
    if args.root:
        # Tables must outlive the process, so their names are kept in the Hive metastore.
        spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
        lake = Lakehouse(spark, filesystem.qualify_path(spark, args.root), args.catalog)
    else:
        lake = Lakehouse.sandbox(build_session())
    args.job(lake, args).show(args.show, truncate=False)
