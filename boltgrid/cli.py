"""Command-line interface. Run with ``python -m boltgrid --store PATH COMMAND`` or through ``spark-submit``."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from boltgrid.domain import BORDER_TOLERANCE
from boltgrid.functions.times import TimeRange
from boltgrid.operators.assignment import Mode, index_states
from boltgrid.plans import boundaries, enrich, layout, load, migrate, refresh, repair
from boltgrid.plans.archive import archive_years
from boltgrid.plans.compact import compact
from boltgrid.plans.corrections import apply_corrections
from boltgrid.plans.csv_ingest import CSV_INGEST_OPTIONS, ingest_csv
from boltgrid.plans.export import export_csv
from boltgrid.plans.ingest import IngestOptions
from boltgrid.plans.install import install
from boltgrid.plans.reports import REPORTS, run_report
from boltgrid.session import build_session
from boltgrid.sources.geojson_files import read_features
from boltgrid.sources.store import Store
from boltgrid.streaming.ingest import start_folder_ingest
from boltgrid.tables import STATES, STRIKES

_LAYOUTS = {
    "time": layout.cluster_by_time,
    "intensity": layout.split_by_intensity,
    "type": layout.split_by_flash_type,
    "location": layout.cluster_by_location,
}
_ROWS_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command against a store and print its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("boltgrid").setLevel(logging.INFO)
    result = args.run(Store(build_session(), args.store), args)
    if isinstance(result, DataFrame):
        result.show(_ROWS_SHOWN, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=1))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boltgrid", description="Load, maintain and query a store of strikes."
    )
    parser.add_argument(
        "--store",
        required=True,
        help="folder of the tables, on any file system Spark can reach",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_cmd(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        options = subparsers.add_parser(name, help=help_text, description=help_text)
        options.set_defaults(run=handler)
        return options

    add_cmd(
        "upgrade",
        lambda store, _: migrate.upgrade(store),
        "create the tables that are missing",
    )
    rollback = add_cmd(
        "rollback",
        lambda store, args: migrate.roll_back(store, args.all),
        "drop the derived tables",
    )
    rollback.add_argument("--all", action="store_true", help="drop every table")

    install_cmd = add_cmd(
        "install",
        _install,
        "create and fill a store from boundaries, strikes and CSV files",
    )
    _add_boundary_options(install_cmd)
    install_cmd.add_argument(
        "--strikes", required=True, help="Parquet table of historic strikes"
    )
    _add_csv_options(install_cmd)

    load_states = add_cmd(
        "load-states", _load_states, "load state boundaries from GeoJSON"
    )
    _add_boundary_options(load_states)
    load_states.add_argument(
        "--merge", action="store_true", help="merge by state code, keeping existing ids"
    )
    _add_boundary_options(
        add_cmd(
            "adopt-states",
            _adopt_states,
            "merge new boundaries and move the strikes they affect",
        )
    )

    bulk_load = add_cmd(
        "bulk-load", _bulk_load, "append typed rows that meet the table's constraints"
    )
    bulk_load.add_argument("--input", required=True, help="Parquet table of typed rows")

    ingest = add_cmd("ingest", _ingest, "validate and load CSV files")
    watch = add_cmd(
        "watch", _watch, "load each CSV file that appears in a folder, once"
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    for options in (ingest, watch):
        _add_csv_options(options)
        options.add_argument(
            "--enrich",
            action="store_true",
            help="assign states and update the derived tables too",
        )
        options.add_argument(
            "--single-line",
            action="store_true",
            help="end a record at every line break",
        )

    correct = add_cmd(
        "correct", _correct, "take resent feed rows as corrections to stored strikes"
    )
    correct.add_argument("--input", required=True, help="Parquet table of feed rows")
    archive = add_cmd("archive", _archive, "move old years out of the live tables")
    archive.add_argument("--output", required=True, help="folder of the archive")
    archive.add_argument(
        "--keep-from", type=int, required=True, help="the first year that stays live"
    )

    assign = add_cmd(
        "assign-states", _assign_states, "give the stored strikes their states"
    )
    assign.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.TWO_PASS)
    assign.add_argument(
        "--tolerance",
        type=float,
        default=BORDER_TOLERANCE,
        help="in degrees, for the second pass",
    )
    add_cmd(
        "clear-states",
        lambda store, _: enrich.undo_enrichment(store),
        "clear every strike's state",
    )

    full_refresh = add_cmd(
        "refresh", _refresh, "recompute the derived tables and audit their keys"
    )
    full_refresh.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if a unique key is broken",
    )
    add_cmd(
        "update",
        lambda store, _: refresh.update(store),
        "take new strikes into the derived tables",
    )
    add_cmd("dedupe", _dedupe, "keep one stored row per event id")
    add_cmd(
        "compact",
        lambda store, _: compact(store),
        "merge the small files that appends leave",
    )
    rewrite = add_cmd(
        "rewrite",
        lambda store, args: _LAYOUTS[args.by](store),
        "sort all strikes for faster reads",
    )
    rewrite.add_argument("--by", choices=list(_LAYOUTS), default="time")
    add_cmd("export", _export, "export the strikes as CSV").add_argument(
        "--output", required=True
    )

    report = add_cmd(
        "report", _report, "answer a standing report from the stored tables"
    )
    report.add_argument("name", choices=list(REPORTS))
    report.add_argument(
        "--between", nargs=2, metavar=("START", "END"), help="ISO times, both included"
    )
    report.add_argument(
        "--states", nargs="*", metavar="NAME", help="state names; none for all states"
    )
    report.add_argument(
        "--save-as", metavar="TABLE", help="store the whole answer as a table"
    )

    run_query = add_cmd(
        "run", _run, "store the result of a ready-made query as a table of its name"
    )
    run_query.add_argument(
        "query", type=_query_named, help="for example storms.storm_clusters"
    )
    run_query.add_argument("--data", required=True, help="folder of the input tables")

    add_cmd("sql", _sql, "query the stored tables with Spark SQL").add_argument(
        "statement"
    )
    add_cmd(
        "status",
        lambda store, _: migrate.row_counts(store.current()),
        "count the rows of each table",
    )
    add_cmd("history", lambda store, _: store.history(), "list what each commit did")
    add_cmd(
        "retired",
        lambda store, _: store.retired_folders(),
        "list the folders that only old versions use",
    )
    return parser


def _add_boundary_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--boundaries", required=True, help="GeoJSON FeatureCollection file or folder"
    )
    options.add_argument("--name-property", default="state_name")
    options.add_argument("--code-property", default="state_code")
    options.add_argument("--region-property", default="region")


def _add_csv_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--input", required=True, help="CSV file or folder")
    options.add_argument("--rejects", required=True, help="folder for rejected rows")


def _read_boundary_features(store: Store, args: argparse.Namespace) -> DataFrame:
    properties = {
        "state_name": args.name_property,
        "state_code": args.code_property,
        "region": args.region_property,
    }
    return read_features(store.spark, args.boundaries, properties)


def _ingest_options(store: Store, args: argparse.Namespace) -> IngestOptions:
    states = index_states(store.read(STATES)) if args.enrich else None
    return replace(
        CSV_INGEST_OPTIONS,
        states=states,
        update_derived=args.enrich,
        multiline=not args.single_line,
    )


def _install(store: Store, args: argparse.Namespace) -> None:
    install(
        store,
        _read_boundary_features(store, args),
        store.spark.read.parquet(args.strikes),
        args.input,
        args.rejects,
    )


def _load_states(store: Store, args: argparse.Namespace) -> DataFrame:
    job = boundaries.upsert_states if args.merge else boundaries.load_states
    return (
        job(store, _read_boundary_features(store, args))
        .drop("geom")
        .orderBy("state_id")
    )


def _bulk_load(store: Store, args: argparse.Namespace) -> dict:
    return load.bulk_load(store, store.spark.read.parquet(args.input))


def _ingest(store: Store, args: argparse.Namespace) -> DataFrame:
    return ingest_csv(
        store.spark, args.input, args.store, args.rejects, _ingest_options(store, args)
    )


def _watch(store: Store, args: argparse.Namespace) -> None:
    start_folder_ingest(
        store, args.input, args.rejects, _ingest_options(store, args), args.every
    ).awaitTermination()


def _assign_states(store: Store, args: argparse.Namespace) -> None:
    enrich.enrich_states(store, args.mode, args.tolerance)


def _adopt_states(store: Store, args: argparse.Namespace) -> None:
    enrich.apply_boundary_update(store, _read_boundary_features(store, args))


def _correct(store: Store, args: argparse.Namespace) -> DataFrame:
    return apply_corrections(store, store.spark.read.parquet(args.input)).filter(
        "revised"
    )


def _archive(store: Store, args: argparse.Namespace) -> dict:
    return archive_years(store, args.output, args.keep_from)


def _refresh(store: Store, args: argparse.Namespace) -> dict:
    return refresh.strict_refresh(store) if args.strict else refresh.refresh(store)


def _report(store: Store, args: argparse.Namespace) -> DataFrame:
    result = run_report(
        store.current(),
        args.name,
        args.between and TimeRange.of(*args.between),
        args.states,
    )
    return store.publish(args.save_as, result) if args.save_as else result


def _dedupe(store: Store, _: argparse.Namespace) -> None:
    repair.remove_duplicates(store)


def _export(store: Store, args: argparse.Namespace) -> str:
    return export_csv(store.read(STRIKES), args.output)


def _query_named(name: str) -> Callable[..., DataFrame]:
    try:
        return pkgutil.resolve_name("boltgrid.queries.{}:{}".format(*name.split(".")))
    except (AttributeError, ImportError, IndexError) as error:
        raise argparse.ArgumentTypeError(
            f"no query {name}; the README lists them"
        ) from error


def _run(store: Store, args: argparse.Namespace) -> DataFrame:
    return store.publish(args.query.__name__, args.query(store.spark, args.data))


def _sql(store: Store, args: argparse.Namespace) -> DataFrame:
    store.register_views()
    return store.spark.sql(args.statement)
