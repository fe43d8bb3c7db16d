"""Pure-Python reference implementations of the XML jobs, reading elements without intermediate JSON or chunking."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

from tests.support.plain_values import (
    day,
    date_range,
    groups,
    parse_integer,
    parse_timestamp,
    pick,
    non_null_values,
    parse_quantity,
)
from tests.support.tables import read_table

# The data contract with the sites is intentionally duplicated here so that tests catch mistakes in the library.
SITE = ["source_system_code", "facility_id"]
INTERFACES = {
    "ADJUSTMENT": "inventory_adjustment/in/inventory",
    "APAPPOINTMENT": "appointment_list/appointment",
    "APPOINTMENT": "appointment_list/appointment",
    "DOCUMENT": "document_list/document",
    "ITEMINFO": "iteminfo_list/iteminfo",
    "LOCATION_MASTER": "location_master/location_info",
    "MANUAL_KPI": "manual_kpi/kpi_list/kpi",
    "SNAPSHOT": "snapshot/inventory_list/inventory",
    "TRADING_PARTNERS": "trading_partner_list/trading_partner",
}
STAGED_INTERFACES = [name for name in INTERFACES if name != "APAPPOINTMENT"]
OTHER_FOLDERS = {
    "ADJUSTMENT": "INVENTORY_ADJUSTMENT",
    "DOCUMENT": "DOCUMENTS TRANSACTION TRANSACTIONS",
    "LOCATION_MASTER": "LOCATIONMASTER LOCATION_INFO LOCATIONINFO",
    "MANUAL_KPI": "MANUALKPI",
    "TRADING_PARTNERS": """TRADING_PARTNER CARRIER VENDOR CUSTOMER CUSTOMERS CONSIGNEE CONSIGNEES GLOBAL_CONSIGNEE
        GLOBAL_CONSIGNEES""",
}
LIST_KEYS = """document document_line document_note pallet inventory appointment note trading_partner iteminfo kpi
    customer_details pallet_occupancy_details location_info""".split()
DEFAULT_UNITS = {
    "date_timezone": "America/New_York",
    "weight_uom": "LB",
    "dimension_uom": "IN",
    "volume_uom": "IN3",
    "temperature_uom": "F",
}


def _decode_content(path: str, content: bytes) -> tuple[str | None, str | None]:
    try:
        data = gzip.decompress(content) if ".gz" in path else content
    except (OSError, EOFError, zlib.error):
        return None, None
    is_utf8 = data.decode(errors="ignore").encode() == data
    encoding = (
        "utf-8"
        if is_utf8
        else "latin1" if set(data) & {0x81, 0x8D, 0x8F, 0x90, 0x9D} else "windows-1252"
    )
    return data.decode(encoding).removeprefix("\N{BYTE ORDER MARK}"), encoding


def _parse_elements(text: str | None) -> ElementTree.Element | None:
    """Return the root in a wrapper element, with names lowercased and nil elements emptied, or None if parsing fails."""
    try:
        root = ElementTree.fromstring(
            re.sub("(?i)urn:wms:|xsi:(?=nil)", "", text or "")
        )
    except ElementTree.ParseError:
        return None
    for node in root.iter():
        node.tag, node.attrib = node.tag.lower(), {
            name.lower(): value for name, value in node.items()
        }
        if node.attrib.pop("nil", None) == "true":
            node.text, node[:] = None, []
    wrapper = ElementTree.Element("holder")
    wrapper.append(root)
    return wrapper


@cache
def files(folder: str) -> list[dict]:
    result = []
    for row in read_table(folder, "xml_files"):
        path, segments = row["path"], row["path"].split("/")
        matches = [
            name
            for name in INTERFACES
            if set(segments[5:6]) & {name, *OTHER_FOLDERS.get(name, "").split()}
        ]
        interface = matches[0] if matches else "UNKNOWN" if len(segments) > 5 else None
        local_time = (
            row["modified_at"]
            .replace(tzinfo=timezone.utc)
            .astimezone(ZoneInfo("America/New_York"))
        )
        content, encoding = _decode_content(path, row["content"])
        root = _parse_elements(content) if matches else None
        error_status = "Unknown_filetype" if interface == "UNKNOWN" else "Parsing_error"
        entries = [] if root is None else root.findall(INTERFACES[interface])
        metadata = {
            **dict(zip(SITE, [*segments[1:3], None, None])),
            "filename": segments[-1].split(".")[0],
            "interface": interface,
            "parsing_date": local_time.strftime(
                "%Y%m%d%H%M%S" if "LOCATION" in path else "%Y%m%d"
            ),
            "day": local_time.date(),
            "status": error_status if root is None else "Parsed",
        }
        result.append(
            {
                **row,
                **metadata,
                "text": content,
                "encoding": encoding,
                "root": root,
                "members": entries,
            }
        )
    return result


def get_parsed_files(folder: str, *interfaces: str) -> list[dict]:
    return [
        file
        for file in files(folder)
        if file["status"] == "Parsed" and file["interface"] in interfaces
    ]


def text(node: ElementTree.Element | None, path: str) -> str | None:
    element = None if node is None else node.find(path)
    return None if element is None else (element.text or "").strip() or None


def texts(node: ElementTree.Element | None, *names: str) -> dict:
    return {name: text(node, name) for name in names}


def posexplode_outer(node: ElementTree.Element | None, path: str):
    return enumerate(([] if node is None else node.findall(path)) or [None], 1)


def members(folder: str, interface: str, position: str = "entry_pos"):
    for file in get_parsed_files(folder, interface):
        for entry_pos, entry in enumerate(file["members"], 1):
            yield {**pick(file, "path", *SITE), position: entry_pos}, entry, file[
                "root"
            ]


def _extract_inventory_fields(node) -> dict:
    return {
        **texts(node, "customer_id", "item_id", "whse_lot_number", "lpn"),
        "units": parse_quantity(text(node, "units")),
    }


def xml_file_classification(folder):
    for file in files(folder):
        silver_folder = (
            f"{file['interface']}/{file['day']:%Y/%m/%d}/"
            if file["interface"] in INTERFACES
            else None
        )
        yield {
            **pick(file, "path", *SITE, "filename", "interface", "parsing_date"),
            "silver_folder": silver_folder,
        }


def xml_encoding_fallback(folder):
    for file in files(folder):
        content = file["text"]
        yield {
            **pick(file, "path", "encoding"),
            "gzipped": ".gz" in file["path"],
            "characters": None if content is None else len(content),
            "non_ascii": (
                None
                if content is None
                else len(content) - len(content.encode("ascii", "ignore"))
            ),
            "text_sha256": (
                None
                if content is None
                else hashlib.sha256(content.encode()).hexdigest()
            ),
        }


def _iter_leaves(node, path):
    direct_text = "".join(
        filter(None, [node.text, *(child.tail for child in node)])
    ).strip()
    yield (f"{path}.#text" if len(node) or node.attrib else path), direct_text
    for name, value in node.items():
        yield f"{path}.{name}", value.strip()
    tag_counts = Counter(child.tag for child in node)
    seen = Counter()
    for child in node:
        index = (
            f"[{seen[child.tag]}]"
            if tag_counts[child.tag] > 1 or child.tag in LIST_KEYS
            else ""
        )
        seen[child.tag] += 1
        yield from _iter_leaves(child, f"{path}.{child.tag}{index}")


def xml_tree_to_json(folder):
    for file in get_parsed_files(folder, *INTERFACES):
        for path, value in _iter_leaves(file["root"], ""):
            if value:
                yield {"path": file["path"], "json_path": path[1:], "value": value}


def snapshot_inventory_rows(folder):
    for row, node, root in members(folder, "SNAPSHOT"):
        yield {
            **row,
            "snapshot_date": day(text(root, "*/snapshot_date")),
            **_extract_inventory_fields(node),
        }


def adjustment_inventory_rows(folder):
    for file in get_parsed_files(folder, "ADJUSTMENT"):
        root = file["root"]
        for direction in ("in", "out"):
            for entry_pos, node in enumerate(
                root.findall(f"inventory_adjustment/{direction}/inventory"), 1
            ):
                yield {
                    **pick(file, "path", *SITE),
                    "ref_type": f"ADJUSTMENT {direction.upper()}",
                    "entry_pos": entry_pos,
                    "hdr_internal_id": parse_integer(text(root, "*/internal_id")),
                    "reason_code": text(root, "*/reason_code"),
                    "transaction_date": parse_timestamp(
                        text(root, "*/transaction_date")
                    ),
                    **_extract_inventory_fields(node),
                }


def appointment_note_rows(folder):
    for interface in ("APPOINTMENT", "APAPPOINTMENT"):
        for row, node, _ in members(folder, interface, "appointment_pos"):
            for note_pos, note in posexplode_outer(node, "appointment_notes/note"):
                yield {
                    **pick(row, "path", "appointment_pos"),
                    **texts(node, "appointment_id", "customer_id", "load_type"),
                    **{
                        name: parse_timestamp(text(node, name))
                        for name in ("scheduled_date", "arrival_date")
                    },
                    "note_pos": note_pos,
                    "interface": interface,
                    "direction": node.get("direction"),
                    "note_text": text(note, "note_text"),
                }


def trading_partner_rows(folder):
    for row, node, _ in members(folder, "TRADING_PARTNERS"):
        partner_fields = {
            "folder": row["path"].split("/")[5],
            "partner_type": node.get("partner_type"),
        }
        yield {
            **row,
            **partner_fields,
            **texts(node, "partner_id", "name"),
            **texts(node.find("address"), "city", "postal_code"),
        }


def iteminfo_rows(folder):
    for row, node, _ in members(folder, "ITEMINFO"):
        yield {
            **row,
            **texts(node, "customer_id", "item_id", "description", "storage_type"),
            "gross_weight": parse_quantity(text(node, "gross_weight")),
            "weight_uom": next(
                (weight.get("uom") for weight in node.findall("gross_weight")), None
            ),
        }


def manual_kpi_occupancy_rows(folder):
    for row, node, _ in members(folder, "MANUAL_KPI", "kpi_pos"):
        for customer_pos, customer in enumerate(node.findall("customer_details"), 1):
            for detail_pos, detail in posexplode_outer(
                customer, "current/pallet_occupancy_details"
            ):
                yield {
                    **row,
                    "customer_pos": customer_pos,
                    "detail_pos": detail_pos,
                    "report_date": day(text(node, "report_date")),
                    "customer_id": text(customer, "customer_id"),
                    "current_units": parse_quantity(text(customer, "current/units")),
                    "storage_type": text(detail, "storage_type"),
                    "occupancy": parse_quantity(text(detail, "occupancy")),
                }


def location_rows_default_units(folder):
    for row, node, root in members(folder, "LOCATION_MASTER"):
        if row["entry_pos"] == 1:
            declared_units = {
                unit.tag: text(unit, ".") for unit in root.findall("*/uoms/*")
            }
            file_fields = {
                **DEFAULT_UNITS,
                **declared_units,
                "create_date": parse_timestamp(text(root, "*/create_date")),
            }
        pallet_positions = {
            name: parse_integer(text(node, name)) for name in ("total_pp", "used_pp")
        }
        yield {
            **row,
            **file_fields,
            **texts(node, "location_id", "room_id"),
            **pallet_positions,
        }


def document_header_refresh(folder):
    for row, node, _ in members(folder, "DOCUMENT", "doc_pos"):
        yield {
            **row,
            **texts(node, "customer_id", "status"),
            **{
                name: parse_timestamp(text(node, name))
                for name in ("create_date", "actual_rcpt_ship_date")
            },
            "document_type": node.get("document_type"),
            "internal_id": parse_integer(text(node, "internal_id")),
            "note_count": sum(
                bool(text(note, "note_text"))
                for note in node.findall("document_notes/document_note")
            ),
            "line_count": len(node.findall("document_lines/document_line")),
            "pallet_count": len(node.findall("pallet")),
        }


def document_detail_refresh(folder):
    for row, node, _ in members(folder, "DOCUMENT", "doc_pos"):
        for line_pos, line in posexplode_outer(node, "document_lines/document_line"):
            for inventory_pos, entry in posexplode_outer(line, "line_dtls/inventory"):
                yield {
                    **row,
                    **pick(
                        _extract_inventory_fields(entry),
                        "whse_lot_number",
                        "lpn",
                        "units",
                    ),
                    "line_pos": line_pos,
                    "inventory_pos": inventory_pos,
                    "document_type": node.get("document_type"),
                    "hdr_internal_id": parse_integer(text(node, "internal_id")),
                    "line_number": parse_integer(text(line, "line_number")),
                    "item_id": text(line, "item_id"),
                    "cut_units": parse_quantity(text(line, "cut_units")),
                }


def xml_intake_stream(folder):
    for key, group in groups(files(folder), "day", "interface", "status"):
        yield {
            "parsing_day": key.pop("day"),
            **key,
            "files": len(group),
            "raw_bytes": sum(len(file["content"]) for file in group),
            "entries": sum(len(file["members"]) for file in group),
        }


def staged_files(folder):
    for key, group in groups(
        get_parsed_files(folder, *STAGED_INTERFACES), "day", "interface", *SITE
    ):
        counts = {
            "n_files": len({f["filename"] for f in group}),
            "entries": sum(len(f["members"]) for f in group),
        }
        yield {"load_date": key.pop("day"), **key, **counts}


def staging_daily_run(folder):
    for interface in STAGED_INTERFACES:
        daily_counts = Counter(
            file["day"] for file in get_parsed_files(folder, interface)
        )
        yield {
            "table_name": interface,
            "load_days": len(daily_counts),
            "first_load_date": min(daily_counts, default=None),
            "last_load_date": max(daily_counts, default=None),
            "files_processed": daily_counts.total(),
            "files_on_last_date": daily_counts[max(daily_counts, default=None)],
        }


def staging_two_day_lookback(folder):
    runs = {1: datetime(2023, 11, 6, 17), 2: datetime(2023, 11, 7, 17)}
    for file in get_parsed_files(folder, *STAGED_INTERFACES):
        eligible_runs = [
            n
            for n, run_at in runs.items()
            if file["modified_at"] <= run_at
            and (run_at.date() - file["day"]).days in (0, 1)
        ]
        state = (
            "loaded"
            if eligible_runs
            else "missed" if file["day"] < date(2023, 11, 5) else "pending"
        )
        load_result = {
            "folder_day": file["day"],
            "state": state,
            "loaded_in_run": min(eligible_runs, default=None),
        }
        yield {**pick(file, "path", "interface"), **load_result}


def interface_completeness_report(folder):
    for report_day in date_range(file["day"] for file in files(folder)):
        counts = Counter(
            f["interface"]
            for f in get_parsed_files(folder, *STAGED_INTERFACES)
            if f["day"] == report_day
        )
        yield {
            "report_day": report_day,
            "n_files": counts.total(),
            "file_counts": ", ".join(
                f"{name}: {count}" for name, count in sorted(counts.items())
            ),
            "missing": ", ".join(sorted(set(STAGED_INTERFACES) - set(counts))),
            "status": {0: "FAIL", 8: "SUCCESS"}.get(len(counts), "CHECK"),
        }


def site_missing_interfaces(folder):
    report_days = date_range(file["day"] for file in files(folder))
    parsed_files = get_parsed_files(folder, *STAGED_INTERFACES)
    for site, rows in groups(
        [*parsed_files, *read_table(folder, "facilityinfo")], *SITE
    ):
        for interface in STAGED_INTERFACES:
            file_days = [
                row["day"] for row in rows if row.get("interface") == interface
            ]
            yield {
                **site,
                "interface": interface,
                "listed": any("pallet_capacity" in row for row in rows),
                "n_files": len(file_days),
                "last_day": max(file_days, default=None),
                "days_missing": len(set(report_days) - set(file_days)),
                "silent_days": (
                    (report_days[-1] - max(file_days)).days if file_days else None
                ),
            }


def _sort_by_arrival(folder, rows, position):
    arrival_times = {file["path"]: file["modified_at"] for file in files(folder)}
    return sorted(
        rows, key=lambda row: (arrival_times[row["path"]], row["path"], row[position])
    )


def item_master_refresh(folder):
    entries = [
        row for row in iteminfo_rows(folder) if row["customer_id"] and row["item_id"]
    ]
    for item_key, versions in groups(
        _sort_by_arrival(folder, entries, "entry_pos"), *SITE, "customer_id", "item_id"
    ):
        latest = versions[-1]
        factor = {"LB": 1, None: 1, "KG": Decimal("2.2046")}.get(latest["weight_uom"])
        weight_lb = (
            None
            if None in (factor, latest["gross_weight"])
            else parse_quantity(str(latest["gross_weight"] * factor))
        )
        attributes = pick(latest, "path", "description", "storage_type")
        yield {
            **item_key,
            **attributes,
            "gross_weight_lb": weight_lb,
            "versions": len(versions),
        }


def location_master_from_xml(folder):
    rows = list(location_rows_default_units(folder))
    master = {}
    for refresh_no, cutoff in ((1, "20231106"), (2, "9")):
        for site, site_files in groups(
            (
                f
                for f in get_parsed_files(folder, "LOCATION_MASTER")
                if f["parsing_date"] < cutoff
            ),
            *SITE,
        ):
            latest_paths = {
                file["path"]
                for file in site_files
                if file["parsing_date"]
                == max(non_null_values(site_files, "parsing_date"))
            }
            candidates = [
                row
                for row in rows
                if row["path"] in latest_paths and row["create_date"]
            ]
            max_create_date = max(
                non_null_values(candidates, "create_date"), default=datetime.min
            )
            if max_create_date > max(
                non_null_values(master.get(str(site), []), "create_date"),
                default=datetime.min,
            ):
                master[str(site)] = [
                    row | {"load": refresh_no}
                    for row in candidates
                    if row["create_date"].date() == max_create_date.date()
                ]
    for row in sum(master.values(), []):
        passthrough = pick(
            row,
            *SITE,
            "location_id",
            "temperature_uom",
            "weight_uom",
            "room_id",
            "total_pp",
            "used_pp",
        )
        renamed = {
            "linear_uom": row["dimension_uom"],
            "wms_create_dt": row["create_date"],
            "refresh_no": row["load"],
        }
        yield passthrough | renamed


def kpi_manual_from_xml(folder):
    staged = []
    for customer_key, details in groups(
        manual_kpi_occupancy_rows(folder), "path", "kpi_pos", "customer_pos"
    ):
        filename = customer_key["path"].split("/")[-1].split(".")[0]
        occupancies = non_null_values(details, "occupancy")
        *stem, version = [*filename.split("_"), "", ""][:3]
        file_fields = {"filename": filename, "stem": tuple(stem), "version": version}
        staged.append(
            details[0]
            | file_fields
            | {"current_pallet_occupancy": sum(occupancies) if occupancies else None}
        )
    sort_columns = [
        "customer_id",
        "current_pallet_occupancy",
        "current_units",
        "facility_id",
        "filename",
        SITE[0],
    ]
    for _, candidates in groups(
        (row for row in staged if row["report_date"]), "report_date", "stem"
    ):
        latest_rows = [
            row
            for row in candidates
            if row["version"] == max(other["version"] for other in candidates)
        ]
        selected_row = min(
            latest_rows,
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )
        yield {
            **pick(selected_row, "report_date", *sort_columns),
            "in_loads_total": 0,
            "rows_left_out": len(candidates) - 1,
        }


def kpi_dock_turn_times(folder):
    join_keys = [*SITE, "appointment_id"]
    events_by_key = {
        tuple(key.values()): rows
        for key, rows in groups(
            read_table(folder, "dock_events"), *join_keys, "event_type"
        )
    }
    appointments = [
        r
        for r in appointment_note_rows(folder)
        if r["interface"] == "APPOINTMENT" and r["appointment_id"]
    ]
    appointments = [
        row | dict(zip(SITE, row["path"].split("/")[1:3])) for row in appointments
    ]
    truck_rows = []
    for appointment_key, versions in groups(
        _sort_by_arrival(folder, appointments, "appointment_pos"), *join_keys
    ):
        if (latest := versions[-1])["scheduled_date"]:
            event_types = ("DOCKED", "DEPARTED", "DEPRIORITIZED")
            event_times = [
                non_null_values(
                    events_by_key.get((*appointment_key.values(), event_type), []),
                    "event_date",
                )
                for event_type in event_types
            ]
            dimensions = {
                name: latest[name] or "-"
                for name in ("customer_id", "direction", "load_type")
            }
            metrics = _compute_truck_metrics(
                latest["scheduled_date"], latest["arrival_date"], *event_times
            )
            truck_rows.append(
                {
                    **appointment_key,
                    **dimensions,
                    "report_date": latest["scheduled_date"].date(),
                    "figures": metrics,
                }
            )
    for group_key, rows in groups(
        truck_rows, "report_date", *SITE, "customer_id", "direction", "load_type"
    ):
        yield group_key | {
            name: sum(row["figures"][name] for row in rows)
            for name in rows[0]["figures"]
        }


def _compute_truck_metrics(
    scheduled, arrival, docking_times, departure_times, deprioritized_times
):
    docking = min(docking_times, default=None)
    departure = max(departure_times, default=None)
    minute = timedelta(minutes=1)
    is_load = bool(arrival or docking or departure)
    is_overdue = datetime(2023, 11, 20) - scheduled > timedelta(hours=24)
    is_late = bool(arrival) and arrival - scheduled > 30 * minute
    has_valid_times = (
        bool(arrival and docking and departure) and arrival <= docking <= departure
    )
    dwell_minutes, turn_minutes = (
        (departure - start) / minute if has_valid_times else 0.0
        for start in (arrival, docking)
    )
    return {
        "loads": is_load,
        "no_shows": not is_load and is_overdue,
        "pending": not is_load and not is_overdue,
        "late_loads": is_late,
        "deprioritized_loads": is_load and bool(deprioritized_times),
        "timed_loads": has_valid_times,
        "dwell_minutes": dwell_minutes,
        "turn_minutes": turn_minutes,
        "slow_turns": turn_minutes > 120,
        "late_slow_turns": turn_minutes > 120 and is_late,
    }
