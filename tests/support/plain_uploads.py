"""Pure-Python reference implementations of the upload jobs, using the csv module and regex-based worksheet parsing."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta

from tests.support.plain_values import (
    day,
    groups,
    parse_timestamp,
    number,
    pick,
    non_null_values,
)
from tests.support.tables import read_table

# The report and worksheet schemas are intentionally duplicated here so that tests catch mistakes in the library.
FLASH_MEASURES = """current_pallets current_cases current_gross_weight inbound_pallets inbound_cases
    inbound_gross_weight outbound_pallets outbound_cases outbound_gross_weight""".split()
FLASH_COLUMNS = (
    FLASH_MEASURES
    + """report_date facility_id customer_id sap_customer_id item_code document_no
    receipt_date lpn pallet_type current_gross_weight_uom uom room wms_address temp""".split()
)
EXPORT_COLUMNS = "customer hierarchy parenth1 site commitment_type contract_start contract_end summary_year".split()
_PERIODS = "jan feb mar apr may jun jul aug sep oct nov dec average".split()
SHEET_COLUMNS = {
    **dict.fromkeys(
        [
            "reference_tab_name",
            "bob_naming_convention_reference",
            "contract",
            *EXPORT_COLUMNS,
        ],
        "string",
    ),
    **dict.fromkeys(["contract_start", "contract_end"], "timestamp_ntz"),
    **dict.fromkeys(
        [
            "col_1",
            *(f"{period}_{year}" for year in (2022, 2023) for period in _PERIODS),
        ],
        "double",
    ),
}


def _route_files(folder, prefix, processed_dir, get_subdirs):
    for row in read_table(folder, "upload_files"):
        path = row["path"]
        name = row["path"].split("/")[-1]
        if path.startswith(prefix):
            already_routed = processed_dir in path or "Raw_files/" in path
            subdirs = None if already_routed else get_subdirs(name)
            yield {
                "path": path,
                "outcome": (
                    "left" if already_routed else "routed" if subdirs else "skipped"
                ),
                "new_path": subdirs
                and "/".join([f"{prefix}Raw_files", *subdirs, name]),
                "size_bytes": len(row["content"]),
            }


def flash_file_routing(folder):
    def get_subdirs(name):
        if not name.endswith(".csv") or name.count("_") != 3:
            return None
        sent_date, _, kind, site = name[:-4].split("_")
        date_parts = [sent_date[:4], sent_date[4:6], sent_date[6:8]]
        return (
            ["Dynamics", *date_parts]
            if "Dynamics" in name
            else [site, *date_parts, kind]
        )

    return _route_files(folder, "Flash_EU/", "Processed_files/", get_subdirs)


def commitments_file_routing(folder):
    def get_subdirs(name):
        if (
            not name.endswith(".xlsx")
            or name.count("-") != 2
            or len(name.split("-")[0].split()) < 2
        ):
            return None
        period, sent_date, description = name[:-5].split("-")
        return [
            " ".join(period.split()[:-1]),
            period.split()[-1],
            sent_date,
            description.strip().replace(" ", "_"),
        ]

    return _route_files(folder, "fixed_commitments/", "loaded/", get_subdirs)


def _read_flash_reports(folder):
    for row in read_table(folder, "upload_files"):
        path_match = re.fullmatch(
            r"Flash_EU/(?:.*/)?[^_/]*_[^_/]*_(INV|IN|OUT)_([^_/]*)\.csv", row["path"]
        )
        if path_match and "Processed_files/" not in row["path"]:
            lines = list(
                filter(
                    None,
                    csv.reader(
                        io.StringIO(row["content"].decode("latin1"), newline="")
                    ),
                )
            )
            status = (
                "empty"
                if not lines
                else "malformed" if max(map(len, lines)) > len(lines[0]) else "read"
            )
            header, *records = lines if status == "read" else [[]]
            yield {
                "path": row["path"],
                "kind": path_match[1],
                "site": path_match[2],
                "status": status,
                "short_records": sum(len(record) < len(header) for record in records),
                "records": [
                    {k.lower(): v for k, v in zip(header, record) if v}
                    for record in records
                ],
            }


def _read_flash_records(folder):
    for report in _read_flash_reports(folder):
        for fields in report["records"]:
            row = {name: fields.get(name) for name in FLASH_COLUMNS} | pick(
                report, "path", "site", "kind"
            )
            if report["kind"] == "INV":
                row["current_gross_weight_uom"] = fields.get("uoms_weight_uom")
            receipt_date = row["receipt_date"]
            row["report_date"] = day(row["report_date"], "%Y%m%d")
            row["receipt_date"] = parse_timestamp(
                receipt_date, "%Y-%m-%d %H:%M:%S"
            ) or parse_timestamp(receipt_date, "%Y-%m-%d")
            for name in FLASH_MEASURES:
                value = number((row[name] or "0").replace(",", "."))
                row[name] = (
                    None
                    if value is None
                    else int(value) if "bound_pallets" in name else float(value)
                )
            yield row


def flash_consolidation(folder):
    return [pick(row, *FLASH_COLUMNS) for row in _read_flash_records(folder)]


def flash_table_load(folder):
    for key, rows in groups(
        _read_flash_records(folder), "report_date", "facility_id", "customer_id"
    ):
        yield {
            **key,
            "records": len(rows),
            "lpns": len(set(non_null_values(rows, "lpn"))),
            "document_count": len(set(non_null_values(rows, "document_no"))),
            **{
                name: sum(
                    non_null_values(rows, name), 0 if "bound_pallets" in name else 0.0
                )
                for name in FLASH_MEASURES
            },
        }


def flash_file_audit(folder):
    for report in _read_flash_reports(folder):
        records = report["records"]
        raw_measures = [
            fields[name]
            for fields in records
            for name in FLASH_MEASURES
            if name in fields
        ]
        counts = {
            "records": len(records),
            "short_records": report["short_records"],
            "bad_report_dates": sum(
                day(fields.get("report_date"), "%Y%m%d") is None for fields in records
            ),
            "bad_numbers": sum(
                number(value.replace(",", ".")) is None for value in raw_measures
            ),
        }
        yield pick(report, "path", "kind", "status") | (
            counts if report["status"] == "read" else dict.fromkeys(counts)
        )


def flash_intake_stream(folder):
    for key, rows in groups(_read_flash_records(folder), "site", "kind"):
        yield {
            **key,
            "files": len(set(non_null_values(rows, "path"))),
            "records": len(rows),
            "first_report_date": min(
                non_null_values(rows, "report_date"), default=None
            ),
            "last_report_date": max(non_null_values(rows, "report_date"), default=None),
            **{
                measure: float(
                    sum(
                        sum(non_null_values(rows, name))
                        for name in FLASH_MEASURES
                        if name.endswith(measure)
                    )
                )
                for measure in ("pallets", "cases", "gross_weight")
            },
        }


def _read_sheet_rows(path, content):
    def extract_text(markup):
        return html.unescape(re.sub("<[^>]*>", "", markup))

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    cells = {}
    pattern = r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>'
    for column, row, attributes, cell_xml in re.findall(
        pattern, parts["xl/worksheets/sheet1.xml"]
    ):
        value = extract_text(cell_xml)
        value = (
            shared_strings[int(value)]
            if 't="s"' in attributes
            else value if "inlineStr" in attributes else float(value)
        )
        if value != "":
            cells.setdefault(int(row), {})[column] = value
    header = {
        k: "col_1" if v == 1 else re.sub("[ -]", "_", v.lower())
        for k, v in cells.get(5, {}).items()
    }
    records = {
        row: {header[k]: v for k, v in values.items() if k in header}
        for row, values in cells.items()
        if row > 5
    }
    return [
        {
            "path": path,
            "sheet_row": row,
            **{
                k: _cast_cell(values.get(k), dtype)
                for k, dtype in SHEET_COLUMNS.items()
            },
        }
        for row, values in records.items()
        if values
    ]


def _cast_cell(value, kind):
    if not isinstance(value, float):
        return {
            "string": value,
            "timestamp_ntz": parse_timestamp(value, "%m/%d/%Y", padded=False),
        }.get(kind)
    if kind == "timestamp_ntz":
        return datetime(1899, 12, 30) + timedelta(value) if value < 2e6 else None
    return value if kind == "double" else str(value).removesuffix(".0")


def _read_pending_workbooks(folder):
    """Return (path, rows) for each pending workbook, latest first; rows is None if the workbook is unreadable."""
    routed_paths = {
        row["path"]
        for row in commitments_file_routing(folder)
        if row["outcome"] == "routed"
    }
    uploads = sorted(
        read_table(folder, "upload_files"),
        key=lambda row: (row["modified_at"], row["path"]),
    )
    pending = [
        r
        for r in uploads
        if r["path"] in routed_paths
        or r["path"].startswith("fixed_commitments/Raw_files/")
    ]
    return [
        (row["path"], _read_sheet_rows(row["path"], row["content"]))
        for row in reversed(pending)
    ]


def commitments_latest_load(folder):
    for row in _read_pending_workbooks(folder)[0][1] or []:
        yield {
            name: value[:256] if isinstance(value, str) else value
            for name, value in row.items()
        }


def commitments_backlog_load(folder):
    for load_order, (path, rows) in enumerate(_read_pending_workbooks(folder), 1):
        averages = non_null_values(rows or [], "average_2023")
        yield {
            "path": path,
            "load_order": load_order,
            "status": "unreadable" if rows is None else "loaded",
            "rows_loaded": len(rows or []),
            "contracts": len(set(non_null_values(rows or [], "contract"))),
            "average_2023_total": sum(averages) if averages else None,
            "latest_contract_end": max(
                non_null_values(rows or [], "contract_end"), default=None
            ),
        }


def _read_all_workbook_rows(folder):
    return [row for _, rows in _read_pending_workbooks(folder) for row in rows or []]


def commitments_clean_export(folder):
    for row in _read_all_workbook_rows(folder):
        values = pick(row, *EXPORT_COLUMNS)
        formatted = {
            k: f"{v:%Y-%m-%d}" if isinstance(v, datetime) else v or "-"
            for k, v in values.items()
        }
        yield {
            **pick(row, "path", "sheet_row"),
            **formatted,
            "complete": "-" not in formatted.values(),
        }


def commitments_monthly_totals(folder):
    normalized_rows = [
        row | {name: row[name] or "-" for name in ("site", "commitment_type")}
        for row in _read_all_workbook_rows(folder)
    ]
    for key, rows in groups(normalized_rows, "site", "commitment_type"):
        for month in range(24):
            month_start = datetime(2022 + month // 12, month % 12 + 1, 1).date()
            values = non_null_values(rows, f"{month_start:%b_%Y}".lower())
            cell_counts = {
                "filled_cells": len(values),
                "blank_cells": len(rows) - len(values),
            }
            yield {
                **key,
                "month_start": month_start,
                "committed": sum(values, 0.0),
                **cell_counts,
            }
