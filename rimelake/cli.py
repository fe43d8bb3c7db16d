"""Command-line interface: `python -m rimelake <job> --input DIR --store DIR`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rimelake.functions.dates import head_office_today, head_office_yesterday
from rimelake.plans.analysis.csv_load import load_csv
from rimelake.plans.analysis.rankings import export_orders_by_weight
from rimelake.plans.analysis.texts import store_word_counts
from rimelake.plans.export import export_packages
from rimelake.plans.housekeeping import run_store_maintenance
from rimelake.plans.job_log import new_run_id
from rimelake.plans.kpi.feeds import read_latest_feeds
from rimelake.plans.kpi.manual import load_manual_kpis
from rimelake.plans.kpi.metrics import merge_metrics
from rimelake.plans.kpi.nightly import run_nightly
from rimelake.plans.kpi.occupancy import load_occupancy
from rimelake.plans.kpi.reports import (
    CUSTOMER_REPORT,
    write_customer_report,
    write_system_manual_report,
)
from rimelake.plans.kpi.restatement import restate_late_movements
from rimelake.plans.kpi.system import merge_system_kpis
from rimelake.plans.locations.master import refresh_master
from rimelake.plans.programs.events import quarantine_events
from rimelake.plans.programs.flat_load import load_flat_events
from rimelake.plans.programs.staging import load_program_staging
from rimelake.plans.scope import Scope
from rimelake.plans.uploads.commitments import export_clean_rows, load_workbooks
from rimelake.plans.uploads.flash import consolidate_reports, load_flash_table
from rimelake.plans.uploads.routing import FLASH_AREA, route_uploads
from rimelake.plans.wms.backlog import BATCH_LIMITS, REGULAR, convert_next_batch
from rimelake.plans.wms.consolidation import update_consolidated
from rimelake.plans.wms.conversion import convert_files
from rimelake.plans.wms.daily import run_daily_load
from rimelake.plans.wms.interfaces import STAGED_INTERFACES
from rimelake.plans.wms.manual_files import load_manual_files
from rimelake.plans.wms.night import run_nightly_pipeline, with_stored_facts
from rimelake.plans.wms.staging import load_interface, lookback_days
from rimelake.plans.wms.turn_times import DockRules, merge_dock_kpis
from rimelake.session import build_session
from rimelake.sources.files import read_folder, stream_folder
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs
from rimelake.streaming.intake import (
    stream_flash_uploads,
    stream_xml_files,
    xml_landing_stream,
)
from rimelake.streaming.locations import stream_locations
from rimelake.streaming.movements import stream_movements
from rimelake.streaming.programs import CONSUMERS, stream_program_events
from rimelake.streaming.runner import POLL_SECONDS

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    "--input": {"help": "folder of the input tables"},
    "--landing": {
        "help": "read landed files from this folder instead of from their input table"
    },
    "--first-day": {**_DATE_ARGUMENT, "help": "first report day (default: yesterday)"},
    "--last-day": {
        **_DATE_ARGUMENT,
        "help": "last report day, included (default: the first)",
    },
    "--all-days": {"action": "store_true", "help": "cover every day"},
    "--site": {
        "nargs": 2,
        "metavar": ("SYSTEM", "FACILITY"),
        "help": "cover one site only",
    },
    "--run-date": {**_DATE_ARGUMENT, "help": "date of the run (default: today)"},
    "--source": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "PATH"),
        "help": "a further KPI table (Parquet)",
    },
    "--stored-facts": {
        "action": "store_true",
        "help": "read movements and documents as built from XML in the store",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time by which trucks were due (default: last midnight)",
    },
    "--grace-minutes": {
        "type": int,
        "default": 30,
        "help": "an arrival later than this is late",
    },
    "--turn-minutes": {
        "type": int,
        "default": 120,
        "help": "a turn longer than this is slow",
    },
    "--one-batch": {
        "action": "store_true",
        "help": "take only the next batch of oldest files",
    },
    "--newest-only": {
        "action": "store_true",
        "help": "take only the newest pending workbook",
    },
    "--poll": {
        "nargs": "?",
        "type": int,
        "const": POLL_SECONDS,
        "help": "poll every so many seconds (60) for good",
    },
    "before": {
        **_DATE_ARGUMENT,
        "help": "first day whose loaded JSON folders stay in their tables",
    },
    "interface": {"choices": STAGED_INTERFACES},
    "consumer": {"choices": list(CONSUMERS)},
    "path": {"help": "file, folder or pattern to read"},
    "target": {"help": "folder that the consumer reads"},
    "table": {"help": "name of the table to replace"},
}
DATE_OPTIONS = ("--first-day", "--last-day", "--all-days")
SCOPE_OPTIONS = ("--input", "--stored-facts", *DATE_OPTIONS, "--site")
FILE_OPTIONS = ("--input", "--landing")


@dataclass(frozen=True)
class Run:
    """Execution context passed to each command."""

    store: Store
    args: argparse.Namespace
    id: str

    @property
    def inputs(self) -> Inputs:
        if not self.args.input:
            raise SystemExit("This job needs --input.")
        inputs = Inputs(self.store.spark, self.args.input)
        return (
            with_stored_facts(inputs, self.store.snapshot())
            if getattr(self.args, "stored_facts", False)
            else inputs
        )

    @property
    def scope(self) -> Scope:
        site = tuple(self.args.site) if getattr(self.args, "site", None) else None
        if self.args.all_days:
            return Scope(site=site)
        first_day = self.args.first_day or head_office_yesterday()
        return Scope.between(first_day, self.args.last_day or first_day, site)

    @property
    def run_date(self) -> date:
        return self.args.run_date or head_office_today()

    @property
    def load_days(self) -> list[date] | None:
        return None if self.args.all_days else lookback_days(self.run_date)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.inputs.table(name) for name in names]

    def files(self, table: str) -> DataFrame:
        if self.args.landing:
            return read_folder(self.store.spark, self.args.landing)
        return self.inputs.table(table, spread_by="path")

    def file_stream(
        self, table: str, read_stream: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        if self.args.landing:
            return read_stream(self.store.spark, self.args.landing)
        return self.inputs.stream(table, spread_by="path")


COMMANDS: dict[str, tuple[Callable[[Run], None], Sequence[str]]] = {}


def command(*options: str) -> Callable:
    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command(*SCOPE_OPTIONS)
def nightly_kpis(run: Run) -> None:
    """Write occupancy, system KPIs and metrics for the sites that reported data."""
    run_nightly(run.store, run.inputs, run.scope, run.id)


@command(*SCOPE_OPTIONS)
def system_kpis(run: Run) -> None:
    """Merge the daily stock, outbound and inbound KPIs into the KPI table."""
    tables = run.tables("inventory_consolidated", "customerinfo", "facilityinfo")
    merge_system_kpis(run.store, *tables, run.scope, run.id)


@command(*SCOPE_OPTIONS)
def restate_late(run: Run) -> None:
    """Recompute the occupancy, system KPIs and metrics affected by late-arriving movements."""
    restate_late_movements(run.store, run.inputs, run.scope, run.id)


@command(*SCOPE_OPTIONS)
def occupancy(run: Run) -> None:
    """Reload the pallet occupancy."""
    load_occupancy(
        run.store, run.inputs.table("inventory_consolidated"), run.scope, run.id
    )


@command(*SCOPE_OPTIONS)
def metrics(run: Run) -> None:
    """Stage the order and adjustment metrics, and merge them into the KPI table."""
    merge_metrics(run.store, run.inputs, run.scope, run.id)


@command(*SCOPE_OPTIONS)
def manual_kpis(run: Run) -> None:
    """Reload the manually entered KPIs."""
    load_manual_kpis(run.store, run.inputs.table("manual_kpi_stg"), run.scope, run.id)


@command(*SCOPE_OPTIONS)
def system_manual_report(run: Run) -> None:
    """Write a side-by-side report of system and manually entered KPIs."""
    write_system_manual_report(run.store, run.inputs, run.scope, run.id)


@command("--input", *DATE_OPTIONS, "--site", "--source")
def customer_report(run: Run) -> None:
    """Build the customer report from the stored KPIs and any additional KPI tables."""
    extra_sources = read_latest_feeds(run.inputs, run.scope) if run.args.input else {}
    extra_sources |= {
        name: run.store.spark.read.parquet(path) for name, path in run.args.source or []
    }
    write_customer_report(run.store, extra_sources, run.scope, run.id)


@command("target", "--input", "--stored-facts", *DATE_OPTIONS)
def export(run: Run) -> None:
    """Export the movements and the stored customer report as daily packages."""
    tables = {
        "movements": run.inputs.table("inventory_consolidated"),
        "kpi_report": run.store.read(CUSTOMER_REPORT),
    }
    export_packages(run.store.spark, tables, run.args.target, run.scope)


@command(*FILE_OPTIONS, "--one-batch")
def convert_xml(run: Run) -> None:
    """Convert new XML files to JSON records."""
    convert = convert_next_batch if run.args.one_batch else convert_files
    convert(run.store, run.files("xml_files"), run_id=run.id)


@command("interface", "--run-date", "--all-days")
def stage(run: Run) -> None:
    """Load one interface's pending records for the run date and the previous day."""
    load_interface(run.store, run.args.interface, run.load_days, run.id)


@command("--run-date", "--all-days")
def daily_load(run: Run) -> None:
    """Load all interfaces, refresh downstream tables, and report on the previous day."""
    run_daily_load(run.store, run.load_days, lookback_days(run.run_date)[:1], run.id)


@command()
def consolidate(run: Run) -> None:
    """Update the item master and the stock movement table from the newly staged records."""
    update_consolidated(run.store, run.id)


@command(*FILE_OPTIONS, *DATE_OPTIONS)
def night(run: Run) -> None:
    """Run the end-to-end pipeline from new XML files to the occupancy and KPI tables."""
    run_nightly_pipeline(
        run.store, run.files("xml_files"), run.inputs, run.scope, run.id
    )


@command(*DATE_OPTIONS)
def manual_files(run: Run) -> None:
    """Reload the manually entered KPIs from the staged XML files."""
    load_manual_files(run.store, run.scope, run.id)


@command(
    "--input", *DATE_OPTIONS, "--site", "--as-of", "--grace-minutes", "--turn-minutes"
)
def dock_kpis(run: Run) -> None:
    """Merge loads, turn times and dwell times into the KPI table."""
    as_of = run.args.as_of or datetime.combine(head_office_today(), datetime.min.time())
    rules = DockRules(
        as_of,
        timedelta(minutes=run.args.grace_minutes),
        timedelta(minutes=run.args.turn_minutes),
    )
    merge_dock_kpis(run.store, run.inputs, rules, run.scope, run.id)


@command("--input")
def locations(run: Run) -> None:
    """Prune the staged location deliveries and refresh the location master."""
    refresh_master(run.store, run.inputs.table("location_stg"), run.id)


@command(*FILE_OPTIONS, "--run-date")
def flash(run: Run) -> None:
    """Route, consolidate and load new flash reports."""
    uploads = run.files("upload_files")
    run_date = run.run_date
    route_uploads(run.store, uploads, FLASH_AREA, run.id)
    consolidate_reports(run.store, uploads, run_date, run.id)
    load_flash_table(run.store, run_date, run.id)


@command(*FILE_OPTIONS, "--newest-only")
def commitments(run: Run) -> None:
    """Route and load pending commitment workbooks."""
    load_workbooks(run.store, run.files("upload_files"), run.args.newest_only, run.id)


@command(*FILE_OPTIONS)
def commitments_export(run: Run) -> None:
    """Export the descriptive columns of the commitment sheets as CSV."""
    export_clean_rows(run.store, run.files("upload_files"), run.id)


@command("--input")
def program_quarantine(run: Run) -> None:
    """Validate new program events and quarantine those that cannot be upserted."""
    quarantine_events(
        run.store, run.inputs.table("program_events", spread_by="message_id"), run.id
    )


@command(*DATE_OPTIONS)
def program_staging(run: Run) -> None:
    """Load landed program payloads into the staging table."""
    load_program_staging(run.store, run.scope.days, run.id)


@command("--input")
def program_flat(run: Run) -> None:
    """Flatten new program events into the wide table with dot-separated column names."""
    load_flat_events(
        run.store,
        run.inputs.table("program_events", spread_by="message_id"),
        run_id=run.id,
    )


@command("--input")
def order_export(run: Run) -> None:
    """Export all orders, sorted by descending weight."""
    export_orders_by_weight(run.store, run.inputs.table("inventory_consolidated"))


@command("path", "table")
def csv(run: Run) -> None:
    """Load CSV files with a header row into a Parquet table."""
    load_csv(run.store, run.args.path, run.args.table, run_id=run.id)


@command("path")
def word_count(run: Run) -> None:
    """Count the words in text files."""
    store_word_counts(run.store, run.args.path)


@command("before")
def housekeeping(run: Run) -> None:
    """Apply retention to loaded JSON directories and compact small streaming outputs."""
    run_store_maintenance(run.store, run.args.before)


@command(*FILE_OPTIONS, "--poll")
def xml_stream(run: Run) -> None:
    """Convert XML files as they land."""
    stream_xml_files(
        run.store, run.file_stream("xml_files", xml_landing_stream), run.args.poll
    ).awaitTermination()


@command(*FILE_OPTIONS, "--poll")
def flash_stream(run: Run) -> None:
    """Route and load flash reports as they are uploaded."""
    uploads = run.file_stream(
        "upload_files", partial(stream_folder, files_per_batch=BATCH_LIMITS[REGULAR])
    )
    stream_flash_uploads(run.store, uploads, run.args.poll).awaitTermination()


@command("--input", "--poll")
def movement_stream(run: Run) -> None:
    """Update the running KPIs as movements arrive."""
    stream_movements(
        run.store, run.inputs.stream("inventory_consolidated"), run.args.poll
    ).awaitTermination()


@command("--input", "--poll")
def location_stream(run: Run) -> None:
    """Update the location master as location data arrives."""
    stream_locations(
        run.store, run.inputs.stream("location_stg"), run.args.poll
    ).awaitTermination()


@command("consumer", "--input", "--poll")
def program_stream(run: Run) -> None:
    """Stream program events to the selected consumer, which lands, forwards, replaces or patches records."""
    events = run.inputs.stream("program_events", spread_by="message_id")
    stream_program_events(
        run.store, events, run.args.consumer, run.args.poll
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rimelake", description="Run one job of the warehouse lakehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (handler, options) in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.add_argument(
            "--store", required=True, help="folder of the output tables"
        )
        job_parser.add_argument(
            "--run-id", help="id of the run in the job log (default: a new one)"
        )
        for option in options:
            job_parser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rimelake").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.job]
    handler(
        Run(
            Store(spark or build_session(), args.store),
            args,
            args.run_id or new_run_id(),
        )
    )
