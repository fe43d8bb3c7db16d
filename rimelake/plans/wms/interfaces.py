"""WMS XML interface definitions and path-based file classification."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import to_head_office_time, format_compact_timestamp
from rimelake.functions.text import file_name, path_segment, translate_values
from rimelake.sources.schemas import SITE_KEY
from rimelake.sources.tables import Inputs

UNKNOWN = "UNKNOWN"

# Elements that are always parsed as lists, even when they occur only once.
LIST_KEYS = frozenset(
    {
        "document",
        "document_line",
        "document_note",
        "pallet",
        "inventory",
        "appointment",
        "note",
        "trading_partner",
        "iteminfo",
        "kpi",
        "customer_details",
        "pallet_occupancy_details",
        "location_info",
    }
)

# Default units for location files that do not specify them.
DEFAULT_UNITS = {
    "date_timezone": "America/New_York",
    "weight_uom": "LB",
    "dimension_uom": "IN",
    "volume_uom": "IN3",
    "temperature_uom": "F",
}

# Placeholder element for a missing list, so that exploding the list keeps the parent row. Real XML
# elements never parse to an empty object.
FILL_VALUE_JSON = "{}"


@dataclass(frozen=True)
class BranchDefault:
    """Default JSON value to use when `branch` is missing from an element at the path `parent`."""

    parent: str
    branch: str
    value: str = f"[{FILL_VALUE_JSON}]"


@dataclass(frozen=True)
class Interface:
    """Specification of one WMS file type.

    An oversized file is split into chunks on `main_list`, and an oversized list element is split on
    each of `inner_lists` in turn. Everything outside the main list, including `side_list`, is
    duplicated in every chunk.
    """

    main_list: str
    other_folders: tuple[str, ...] = ()
    inner_lists: tuple[str, ...] = ()
    side_list: str | None = None
    defaults: tuple[BranchDefault, ...] = ()
    is_staged: bool = True


_APPOINTMENT_NOTES = BranchDefault(
    "appointment_list.appointment", "appointment_notes.note"
)

INTERFACES = {
    "ADJUSTMENT": Interface(
        "inventory_adjustment.in.inventory",
        other_folders=("INVENTORY_ADJUSTMENT",),
        side_list="inventory_adjustment.out.inventory",
    ),
    "APAPPOINTMENT": Interface(
        "appointment_list.appointment", defaults=(_APPOINTMENT_NOTES,), is_staged=False
    ),
    "APPOINTMENT": Interface(
        "appointment_list.appointment", defaults=(_APPOINTMENT_NOTES,)
    ),
    "DOCUMENT": Interface(
        "document_list.document",
        other_folders=("DOCUMENTS", "TRANSACTION", "TRANSACTIONS"),
        inner_lists=("document_lines.document_line", "line_dtls.inventory"),
        defaults=(
            BranchDefault("document_list.document", "document_notes.document_note"),
            BranchDefault(
                "document_list.document.document_lines.document_line",
                "line_dtls.inventory",
            ),
            BranchDefault("document_list.document", "document_lines.document_line"),
        ),
    ),
    "ITEMINFO": Interface("iteminfo_list.iteminfo"),
    "LOCATION_MASTER": Interface(
        "location_master.location_info",
        other_folders=("LOCATIONMASTER", "LOCATION_INFO", "LOCATIONINFO"),
        defaults=tuple(
            BranchDefault("location_master", f"uoms.{unit}", json.dumps(value))
            for unit, value in DEFAULT_UNITS.items()
        ),
    ),
    "MANUAL_KPI": Interface(
        "manual_kpi.kpi_list.kpi",
        other_folders=("MANUALKPI",),
        defaults=(
            BranchDefault(
                "manual_kpi.kpi_list.kpi.customer_details",
                "current.pallet_occupancy_details",
            ),
        ),
    ),
    "SNAPSHOT": Interface("snapshot.inventory_list.inventory"),
    "TRADING_PARTNERS": Interface(
        "trading_partner_list.trading_partner",
        other_folders=(
            "TRADING_PARTNER",
            "CARRIER",
            "VENDOR",
            "CUSTOMER",
            "CUSTOMERS",
            "CONSIGNEE",
            "CONSIGNEES",
            "GLOBAL_CONSIGNEE",
            "GLOBAL_CONSIGNEES",
        ),
    ),
}

STAGED_INTERFACES = [
    name for name, interface in INTERFACES.items() if interface.is_staged
]

_INTERFACE_BY_FOLDER = {
    folder: name
    for name, interface in INTERFACES.items()
    for folder in (name, *interface.other_folders)
}


def type_folder() -> Column:
    """Return the sixth segment of Processed/<system>/<facility>/<month>/<day>/<folder>/<name>."""
    return path_segment(F.col("path"), 6)


def interface_from_path() -> Column:
    """Map a file's folder to its interface: UNKNOWN if the folder is unrecognized, null if it is missing."""
    mapped_interface = translate_values(type_folder(), _INTERFACE_BY_FOLDER)
    return F.coalesce(mapped_interface, F.when(type_folder().isNotNull(), UNKNOWN))


def filter_by_interface(files: DataFrame, *interfaces: str) -> DataFrame:
    return files.filter(interface_from_path().isin(*interfaces))


def classify_files(files: DataFrame) -> DataFrame:
    """Add site, file name and interface from the path, and the arrival date in head office time.

    Location files can supersede each other within a day, so their `parsing_date` includes the time.
    """
    path = F.col("path")
    arrived_at = to_head_office_time(F.col("modified_at"))
    return files.withColumns(
        {
            "source_system_code": path_segment(path, 2),
            "facility_id": path_segment(path, 3),
            "filename": F.substring_index(file_name(path), ".", 1),
            "interface": interface_from_path(),
            "parsing_date": F.when(
                path.contains("LOCATION"), format_compact_timestamp(arrived_at)
            ).otherwise(format_compact_timestamp(arrived_at, 8)),
            "parsing_day": arrived_at.cast("date"),
        }
    )


def read_landed_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files, distributed across partitions for parallel parsing."""
    return Inputs(spark, data_dir).table("xml_files", spread_by="path")


def xml_file_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's site, file name, interface and target folder without reading its content."""
    files = classify_files(Inputs(spark, data_dir).table("xml_files"))
    date_path = F.translate(F.col("parsing_day").cast("string"), "-", "/")
    silver_folder = F.when(
        F.col("interface") != UNKNOWN, F.format_string("%s/%s/", "interface", date_path)
    )
    return files.select(
        "path",
        *SITE_KEY,
        "filename",
        "interface",
        "parsing_date",
        silver_folder.alias("silver_folder"),
    )
