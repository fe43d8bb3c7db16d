"""Small input tables sampled from a few edge-case values to produce key collisions, ties, duplicates and missing keys."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from rimelake.sources.schemas import QUANTITY
from tests.support.odd_files import (
    edge_case_dock_events,
    edge_case_events,
    edge_case_uploads,
    edge_case_xml_files,
)
from tests.support.tables import get_column_types, write_table

# In the test session's time zone, daylight saving time started on 2023-03-12 and ended on 2023-11-05.
_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 4, 23, 59, 59, 999999),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 9, 15),
    datetime(2023, 11, 6),
    datetime(2023, 11, 13, 12),
]

VALUES_BY_TYPE = {
    "string": ["a", "B", "", None],
    "int": [-4, 0, 1, 2, 9, None],
    "bigint": [0, 1, 2, 7, None],
    "double": [-1.5, 0.1, 1e9, float("nan"), float("inf"), float("-inf"), None],
    "date": [
        date(2023, 11, 4),
        date(2023, 11, 5),
        date(2023, 11, 6),
        date(2023, 11, 13),
        None,
    ],
    "timestamp_ntz": [*_TIMES, None],
    QUANTITY: [
        *map(Decimal, ["-2.5", "0", "0.0001", "0.25", "1", "1", "12.5", "99999.9999"]),
        None,
    ],
}

VALUES_BY_NAME = {
    "source_system_code": ["PWR", "KTX"],
    "facility_id": ["F1", "F1", "F1", "F2", "F1 ", "-", "%"],
    "customer_id": ["C1", "C1", "C1", "C2", "-", "/", "", None],
    "ref_type": [
        "STORAGE",
        "STORAGE",
        "ORDER",
        "ORDER",
        "RECEIPT",
        "ADJUSTMENT IN",
        "ADJUSTMENT OUT",
        "order",
        None,
    ],
    "document_type": ["ORDER", "ORDER", "ORDER", "RECEIPT", None],
    "status": ["DISPATCHED", "DISPATCHED", "Dispatched", "OPEN", None],
    "storage_type": ["C", "F", "D", "f", "freezer", "", " d", None],
    "kpi_exclude_flag": [None, None, None, None, "N", ""],
    "internal_id": [0, 1, 2, 3],
    "whse_lot_number": ["L1", "L1", "", None],
    "key_nm": ["AMC_CUT_CODES", "AMC_ADJUSTMENT_CODES", "OTHER"],
    "misc1": ["TRUE", "TRUE", "TRUE", "true", None],
    "misc2": ["1", "0", "-3", " 3", "2", "02", "1.5", "", "n/a", None],
    "parsing_date": [
        "20231101090000",
        "20231105235959",
        "20231106000000",
        "20231109",
        "202311",
    ],
    "filename": [
        "F1_C1_9",
        "F1_C1_10",
        "F1_C1_9_copy",
        "F1_C1",
        "F1_C2_",
        "F2",
        "",
        "F2_C1_20231105010101",
    ],
    "last_update_date": [
        "2023-11-05 01:30:00",
        "2023-03-12 02:30:00",
        "2023-11-05",
        "0000-00-00 00:00:00",
        None,
    ],
    "text": ["a b  c", " a\r\nb \n\n\rA", "tab\tstays", "", "\n", " ", "é é", None],
    "p_name": [
        "red",
        "bored straße",
        "",
        " a  b ",
        "RED",
        "a😀a",
        "😀 red\nline",
        "ǆ ŉ i",
        None,
    ],
}

# Row count and column value overrides for each table.
TABLE_SPECS = {
    "inventory_consolidated": (2500, {}),
    "document_hdr": (70, {}),
    "document_dtl": (300, {"hdr_internal_id": [0, 1, 2, 7]}),
    "inventory_transaction": (900, {}),
    "customerinfo": (30, {"customer_id": ["C1", "C1", "C2", "C9", "-", "-", ""]}),
    "facilityinfo": (8, {}),
    "cfg_customer_settings": (
        250,
        {"customer_id": ["C1", "C2", "-", "----", "/", None]},
    ),
    "manual_kpi_stg": (
        200,
        {
            "report_date": [
                "2023-11-05",
                "2023-11-05",
                "2023-11-06",
                "2023-11-31",
                "2023-11-6",
                " 2023-11-05",
                None,
            ],
            "facility_id": ["F1", "F1", "F2", None],
        },
    ),
    "location_stg": (90, {}),
    "customer": (60, {}),
    "lineitem": (60, {"l_orderkey": list(range(16))}),
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name, (row_count, overrides) in TABLE_SPECS.items():
        values = VALUES_BY_NAME | overrides
        pools = {
            column: values.get(column) or VALUES_BY_TYPE[dtype]
            for column, dtype in get_column_types(name).items()
        }
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(row_count)
        ]
        write_table(output_dir, name, rows + rows[: row_count // 10])
    write_table(
        output_dir,
        "nation",
        [{"n_nationkey": key, "n_name": f"N{key}"} for key in (0, 1, 5)],
    )
    write_table(
        output_dir,
        "documents",
        [{"doc_id": n, "text": t} for n, t in enumerate(VALUES_BY_NAME["text"] * 2)],
    )
    write_table(
        output_dir,
        "part",
        [{"p_partkey": n, "p_name": t} for n, t in enumerate(VALUES_BY_NAME["p_name"])],
    )
    write_table(output_dir, "xml_files", edge_case_xml_files())
    write_table(output_dir, "dock_events", edge_case_dock_events())
    write_table(output_dir, "upload_files", edge_case_uploads())
    write_table(output_dir, "program_events", edge_case_events())
