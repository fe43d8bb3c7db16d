"""Flatten the records of each interface into typed rows.

The functions accept whole-file records as well as silver or staged chunks. In both cases, list
elements are numbered by their position in the source file. None of the functions triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import parse_date, parse_timestamp
from rimelake.functions.numbers import parse_integer, parse_number
from rimelake.functions.xml_nodes import (
    NODE_TYPE,
    NODE_LIST_TYPE,
    get_nodes,
    parse_branches,
    get_text,
)
from rimelake.plans.kpi.movements import ADJUSTMENT_IN, ADJUSTMENT_OUT
from rimelake.plans.wms.conversion import pruned_tree_json, select_parsed_records
from rimelake.plans.wms.interfaces import (
    DEFAULT_UNITS,
    INTERFACES,
    filter_by_interface,
    read_landed_xml,
    type_folder,
)
from rimelake.plans.wms.parsing import parse_files
from rimelake.sources.schemas import SITE_KEY

# Parsers for the non-string columns. Values that fail to parse become null.
PARSERS: Mapping[str, Callable[[Column], Column]] = {
    **dict.fromkeys(["snapshot_date", "report_date"], parse_date),
    **dict.fromkeys(
        [
            "create_date",
            "actual_rcpt_ship_date",
            "transaction_date",
            "scheduled_date",
            "arrival_date",
        ],
        parse_timestamp,
    ),
    **dict.fromkeys(
        ["internal_id", "hdr_internal_id", "line_number", "total_pp", "used_pp"],
        parse_integer,
    ),
    **dict.fromkeys(
        ["units", "cut_units", "current_units", "occupancy", "gross_weight"],
        parse_number,
    ),
}

STOCK_FIELDS = ["customer_id", "item_id", "whse_lot_number", "lpn", "units"]


def with_fields(rows: DataFrame, *names: str, **paths: str) -> DataFrame:
    """Add typed columns from the current `node`: direct children by name, other fields by path."""
    paths = {name: name for name in names} | paths
    return _with_typed_columns(
        rows, {name: get_text(F.col("node"), path) for name, path in paths.items()}
    )


def _with_typed_columns(
    rows: DataFrame, raw_columns: Mapping[str, Column]
) -> DataFrame:
    parsed_columns = {
        name: PARSERS[name](F.col(name)) for name in raw_columns if name in PARSERS
    }
    return rows.withColumns(dict(raw_columns)).withColumns(parsed_columns)


def with_file_fields(
    records: DataFrame, interface: str, *list_paths: str, **fields: str
) -> DataFrame:
    """Add typed columns from root-relative paths, and a `tree` column that also includes `list_paths`."""
    root = INTERFACES[interface].main_list.partition(".")[0]
    branch_types = dict.fromkeys(list_paths, NODE_LIST_TYPE) | {
        f"{root}.{path}": NODE_TYPE for path in fields.values()
    }
    rows = records.withColumn("tree", parse_branches(pruned_tree_json(), branch_types))
    return _with_typed_columns(
        rows,
        {name: get_text(F.col(f"tree.{root}.{path}")) for name, path in fields.items()},
    )


def explode_entries(
    records: DataFrame, interface: str, position: str, **fields: str
) -> DataFrame:
    """Explode an interface's main and side lists into rows with `node`, `list_path` and the file-level `fields`."""
    spec = INTERFACES[interface]
    list_paths = [path for path in (spec.main_list, spec.side_list) if path]
    rows = with_file_fields(records, interface, *list_paths, **fields)

    # The side list is duplicated in every chunk, so read it from the first chunk only.
    def build_list_struct(path: str) -> Column:
        elements = F.when(
            F.lit(path == spec.main_list) | (F.col("chunk_no") == 1),
            F.col(f"tree.{path}"),
        )
        return F.struct(F.lit(path).alias("list_path"), elements.alias("members"))

    rows = rows.select("*", F.inline(F.array(*map(build_list_struct, list_paths))))
    rows = rows.withColumn(
        "positions", F.when(F.col("list_path") == spec.main_list, F.col("positions"))
    )
    rows = rows.select("*", F.posexplode("members").alias(position, "node"))
    return _with_source_position(
        rows.drop("xml_top", "xml_data", "tree", "members"), position, level=0
    )


def explode_children(
    rows: DataFrame, path: str, position: str, level: int, keep_childless: bool = True
) -> DataFrame:
    """Explode the child list at `path`, which is nested `level` lists below the main list."""
    explode = F.posexplode_outer if keep_childless else F.posexplode
    parent_columns = [name for name in rows.columns if name != "node"]
    children = explode(get_nodes(F.col("node"), path)).alias(position, "node")
    return _with_source_position(
        rows.select(*parent_columns, children), position, level
    )


def first_position(level: int) -> Column:
    """Return the source position of a record's first list element at the given nesting level."""
    return F.coalesce(F.get("positions", level), F.lit(1))


def _with_source_position(rows: DataFrame, position: str, level: int) -> DataFrame:
    return rows.withColumn(position, first_position(level) + F.zeroifnull(position))


def snapshot_rows(records: DataFrame) -> DataFrame:
    return with_fields(
        explode_entries(
            records, "SNAPSHOT", "entry_pos", snapshot_date="snapshot_date"
        ),
        *STOCK_FIELDS,
    )


def adjustment_rows(records: DataFrame) -> DataFrame:
    header_fields = {
        "hdr_internal_id": "internal_id",
        "reason_code": "reason_code",
        "transaction_date": "transaction_date",
    }
    rows = with_fields(
        explode_entries(records, "ADJUSTMENT", "entry_pos", **header_fields),
        *STOCK_FIELDS,
    )
    is_incoming = F.col("list_path") == INTERFACES["ADJUSTMENT"].main_list
    return rows.withColumn(
        "ref_type", F.when(is_incoming, ADJUSTMENT_IN).otherwise(ADJUSTMENT_OUT)
    )


APPOINTMENT_FIELDS = [
    "appointment_id",
    "direction",
    "customer_id",
    "load_type",
    "scheduled_date",
    "arrival_date",
]


def appointment_rows(records: DataFrame) -> DataFrame:
    appointments = with_fields(
        explode_entries(records, "APPOINTMENT", "appointment_pos"), *APPOINTMENT_FIELDS
    )
    return with_fields(
        explode_children(appointments, "appointment_notes.note", "note_pos", level=1),
        "note_text",
    )


def flatten_partners(records: DataFrame) -> DataFrame:
    partners = explode_entries(
        records.withColumn("folder", type_folder()), "TRADING_PARTNERS", "entry_pos"
    )
    address_fields = {"city": "address.city", "postal_code": "address.postal_code"}
    return with_fields(partners, "partner_type", "partner_id", "name", **address_fields)


ITEM_FIELDS = ["customer_id", "item_id", "description", "storage_type", "gross_weight"]


def flatten_items(records: DataFrame) -> DataFrame:
    return with_fields(
        explode_entries(records, "ITEMINFO", "entry_pos"),
        *ITEM_FIELDS,
        weight_uom="gross_weight.uom",
    )


def occupancy_rows(records: DataFrame) -> DataFrame:
    kpis = with_fields(explode_entries(records, "MANUAL_KPI", "kpi_pos"), "report_date")
    customers = explode_children(
        kpis, "customer_details", "customer_pos", level=1, keep_childless=False
    )
    customers = with_fields(customers, "customer_id", current_units="current.units")
    details = explode_children(
        customers, "current.pallet_occupancy_details", "detail_pos", level=2
    )
    return with_fields(details, "storage_type", "occupancy")


LOCATION_FIELDS = ["location_id", "room_id", "total_pp", "used_pp"]


def location_rows(records: DataFrame) -> DataFrame:
    unit_fields = {unit: f"uoms.{unit}" for unit in DEFAULT_UNITS}
    locations = explode_entries(
        records,
        "LOCATION_MASTER",
        "entry_pos",
        create_date="create_date",
        **unit_fields,
    )
    return with_fields(locations, *LOCATION_FIELDS)


def read_landed_records(
    spark: SparkSession, data_dir: str, *interfaces: str
) -> DataFrame:
    """Read the landed files of the given interfaces directly, returning one record per parsed file."""
    return select_parsed_records(
        parse_files(filter_by_interface(read_landed_xml(spark, data_dir), *interfaces))
    )


def snapshot_inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per stock entry in the snapshot files."""
    rows = snapshot_rows(read_landed_records(spark, data_dir, "SNAPSHOT"))
    return rows.select("path", "entry_pos", *SITE_KEY, "snapshot_date", *STOCK_FIELDS)


def adjustment_inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock additions and removals from the adjustment files as one DataFrame."""
    rows = adjustment_rows(read_landed_records(spark, data_dir, "ADJUSTMENT"))
    header_columns = ["hdr_internal_id", "reason_code", "transaction_date"]
    return rows.select(
        "path", "ref_type", "entry_pos", *SITE_KEY, *header_columns, *STOCK_FIELDS
    )


def appointment_note_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dock appointment note. An appointment without notes still produces one row."""
    rows = appointment_rows(
        read_landed_records(spark, data_dir, "APPOINTMENT", "APAPPOINTMENT")
    )
    return rows.select(
        "path",
        "appointment_pos",
        "note_pos",
        "interface",
        *APPOINTMENT_FIELDS,
        "note_text",
    )


def trading_partner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carriers, consignees, customers and vendors from all partner folders as one DataFrame."""
    rows = flatten_partners(read_landed_records(spark, data_dir, "TRADING_PARTNERS"))
    partner_columns = ["partner_type", "partner_id", "name", "city", "postal_code"]
    return rows.select("path", "entry_pos", *SITE_KEY, "folder", *partner_columns)


def iteminfo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in the item master files, including its weight unit."""
    rows = flatten_items(read_landed_records(spark, data_dir, "ITEMINFO"))
    return rows.select("path", "entry_pos", *SITE_KEY, *ITEM_FIELDS, "weight_uom")


def manual_kpi_occupancy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per manual KPI occupancy detail. A customer without details still produces one row."""
    rows = occupancy_rows(read_landed_records(spark, data_dir, "MANUAL_KPI"))
    value_columns = [
        "report_date",
        "customer_id",
        "current_units",
        "storage_type",
        "occupancy",
    ]
    return rows.select(
        "path", "kpi_pos", "customer_pos", "detail_pos", *SITE_KEY, *value_columns
    )


def location_rows_default_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location in the location files, with defaults for missing units."""
    rows = location_rows(read_landed_records(spark, data_dir, "LOCATION_MASTER"))
    return rows.select(
        "path", "entry_pos", *SITE_KEY, "create_date", *LOCATION_FIELDS, *DEFAULT_UNITS
    )
