"""Landed files and events for the tests. All data is synthetic, including the malformed inputs."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

NOON = datetime(2023, 11, 6, 12)


def make_landed_file(
    path: str, content: str | bytes, modified_at: datetime = NOON
) -> dict:
    return {
        "path": path,
        "modified_at": modified_at,
        "content": content.encode() if isinstance(content, str) else content,
    }


def make_xml_file(
    folder: str,
    name: str,
    content: str | bytes,
    modified_at: datetime = NOON,
    site: str = "PWR/F1",
) -> dict:
    return make_landed_file(
        f"Processed/{site}/2023-November/06-Monday/{folder}/{name}",
        content,
        modified_at,
    )


def xml_element(tag: str, *inner_xml: str, **children) -> str:
    return (
        f"<{tag}>"
        + "".join(f"<{k}>{v}</{k}>" for k, v in children.items())
        + "".join(inner_xml)
        + f"</{tag}>"
    )


def inventory_xml(count: int = 1, **fields) -> str:
    entries = (
        {"customer_id": "C1", "item_id": "I1", "lpn": f"{n:04d}", "units": n, **fields}
        for n in range(count)
    )
    return "".join(xml_element("inventory", **entry) for entry in entries)


def snapshot(entries: str, snapshot_date: str = "2023-11-06") -> str:
    return xml_element("snapshot", snapshot_date=snapshot_date, inventory_list=entries)


def document_line_xml(line_number: int, entries: str) -> str:
    return xml_element(
        "document_line",
        line_number=line_number,
        item_id="I1",
        cut_units="0.5",
        line_dtls=entries,
    )


def document_xml(
    internal_id: int | str, lines: str, status: str = "DISPATCHED", extra: str = ""
) -> str:
    fields = {"internal_id": internal_id, "customer_id": "C1", "status": status}
    text = xml_element(
        "document",
        extra,
        **fields,
        actual_rcpt_ship_date="2023-11-05T01:30:00",
        document_lines=lines,
    )
    return text.replace("<document>", '<document document_type="ORDER">', 1)


def document_list_xml(*documents: str) -> str:
    return xml_element("document_list", *documents)


def edge_case_xml_files() -> list[dict]:
    builders = [
        _edge_case_snapshots,
        _invalid_files,
        _edge_case_partners,
        _edge_case_documents,
        _other_edge_case_feeds,
        _conflicting_versions,
    ]
    return [file for builder in builders for file in builder()]


# A long field value, so that a few hundred entries are enough to produce an oversized file.
_PADDING = {"whse_lot_number": "é" * 3000}


def _edge_case_snapshots() -> list[dict]:
    entries_without_fields = (
        '<inventory/><inventory>x</inventory><inventory xsi:nil="true"/>'
    )
    return [
        make_xml_file(
            "SNAPSHOT",
            "one.xml",
            snapshot(inventory_xml(1)),
            datetime(2023, 11, 5, 3, 59, 59),
        ),
        make_xml_file(
            "SNAPSHOT", "none.xml", snapshot("", "2023-02-30"), datetime(2023, 11, 5, 4)
        ),
        make_xml_file(
            "SNAPSHOT",
            "zipped.v2.xml.gz",
            gzip.compress(snapshot(inventory_xml(3, units="n/a")).encode()),
        ),
        make_xml_file("SNAPSHOT", "members.xml", snapshot(entries_without_fields)),
        make_xml_file(
            "SNAPSHOT",
            "units.xml",
            snapshot(
                "".join(
                    inventory_xml(units=u) for u in ("1e2", " .5 ", "NaN", "9" * 20)
                )
            ),
        ),
        make_xml_file(
            "SNAPSHOT",
            "other_root.xml",
            "<A b=' c ' d=''>text<x>1</x>tail<X>2</X><!-- c --><y><z/></y></A>",
        ),
        make_xml_file("SNAPSHOT", "text_root.xml", "<snapshot>just text</snapshot>"),
        make_xml_file(
            "SNAPSHOT",
            "large.xml",
            snapshot(inventory_xml(200, **_PADDING)),
            datetime(2023, 11, 6, 17),
        ),
    ]


def _invalid_files() -> list[dict]:
    return [
        make_xml_file("SNAPSHOT", "cut_off.xml", snapshot(inventory_xml(2))[:-9]),
        make_xml_file("SNAPSHOT", "empty.xml", b"", datetime(2023, 11, 1, 12)),
        make_xml_file("SNAPSHOT", "two_roots.xml", "<a/><b/>"),
        make_xml_file("SNAPSHOT", "bad_zip.xml.gz", gzip.compress(b"<a/>")[:-6]),
        make_xml_file("SNAPSHOT", "not_zipped.xml.gz", "<a/>"),
        make_xml_file("snapshot", "lower_case.xml", snapshot(inventory_xml(1))),
        make_landed_file("Processed/PWR/F1/short.xml", snapshot(inventory_xml(1))),
        make_landed_file("LOCATION.xml", "<a/>", datetime(2023, 11, 5, 6, 30)),
    ]


def _edge_case_partners() -> list[dict]:
    partner_template = xml_element(
        "trading_partner_list",
        '<trading_partner partner_type="X"><name>{}</name></trading_partner>',
    )
    wrong_encoding_xml = (
        "<?xml version='1.0' encoding='UTF-16'?>" + partner_template.format("€é")
    )
    mixed_schema_xml = xml_element(
        "urn:wms:Trading_Partner_List",
        xml_element(
            "URN:WMS:TRADING_PARTNER",
            name='{"#text": "json"}',
            address="text",
            partner_id="007",
        ),
        xml_element(
            "trading_partner",
            '<name lang="en"> [x] </name>',
            address="<city>Q</city><postal_code/>",
        ),
    )
    return [
        make_xml_file(
            "CARRIER",
            "utf8.xml",
            "\N{BYTE ORDER MARK}"
            + partner_template.format("Ünï 😀 &amp; <![CDATA[<b>]]>"),
        ),
        make_xml_file("VENDOR", "cp1252.xml", wrong_encoding_xml.encode("cp1252")),
        make_xml_file(
            "CUSTOMERS",
            "latin1.xml",
            partner_template.format("a\x81é").encode("latin1"),
            datetime(2023, 11, 6, 17, 0, 1),
        ),
        make_xml_file("TRADING_PARTNERS", "shapes.xml", mixed_schema_xml),
    ]


def _edge_case_documents() -> list[dict]:
    notes = "<document_notes><document_note/><document_note><note_text>n</note_text></document_note></document_notes>"
    sparse_xml = document_list_xml(
        document_xml(
            1,
            document_line_xml(1, inventory_xml(2))
            + document_line_xml(2, "")
            + "<document_line/>",
            extra=notes + "<pallet/><pallet/>",
        ),
        document_xml("x1", ""),
        "<document/>",
        document_xml(3, "<document_line><line_dtls/></document_line>"),
    )
    oversized_xml = document_list_xml(
        document_xml(1, document_line_xml(1, inventory_xml(1))),
        document_xml(
            2,
            document_line_xml(1, inventory_xml(3))
            + document_line_xml(2, inventory_xml(200, **_PADDING))
            + document_line_xml(3, ""),
            extra=notes,
        ),
        document_xml(3, ""),
    )
    return [
        make_xml_file("DOCUMENTS", "gaps.xml", sparse_xml),
        make_xml_file(
            "TRANSACTION",
            "large.xml",
            oversized_xml,
            datetime(2023, 11, 7, 17, 0, 1),
            "KTX/F9",
        ),
    ]


def _other_edge_case_feeds() -> list[dict]:
    in_and_out_adjustment = xml_element(
        "inventory_adjustment",
        xml_element("in", inventory_xml(2)),
        internal_id=5,
        out=inventory_xml(),
    )
    out_only_adjustment = xml_element(
        "inventory_adjustment",
        xml_element("in", "x"),
        out=inventory_xml(2),
        reason_code="R",
    )
    appointments = xml_element(
        "appointment_list",
        xml_element(
            "appointment",
            appointment_notes="<note/><note><note_text>a\nb</note_text></note>",
        ),
        xml_element(
            "appointment",
            scheduled_date="2023-03-12T02:30:00",
            arrival_date="2023-11-05 01:30:00",
        ),
    )
    items = xml_element(
        "iteminfo_list",
        xml_element(
            "iteminfo",
            '<gross_weight UOM="KG">2.50</gross_weight>',
            customer_id="C1",
            item_id="I1",
        ),
        xml_element("iteminfo", '<gross_weight uom="LB"/>'),
        xml_element(
            "iteminfo", '<gross_weight xsi:nil="true" uom="KG">9</gross_weight>'
        ),
        xml_element("iteminfo", gross_weight=7),
    )
    customers = [
        "<customer_details/>",
        xml_element("customer_details", customer_id="C1", current="<units>4</units>"),
        xml_element(
            "customer_details",
            current=xml_element("pallet_occupancy_details", occupancy=3) * 2,
        ),
    ]
    kpis = xml_element("kpi", report_date="2023-11-05") + xml_element(
        "kpi", *customers, report_date="11/05/2023"
    )
    partial_uom_locations = xml_element(
        "location_master",
        xml_element("location_info", location_id="01", total_pp=4) * 2,
        uoms='<weight_uom>KG</weight_uom><volume_uom/><dimension_uom xsi:nil="true"/>',
    )
    return [
        make_xml_file("ADJUSTMENT", "both.xml", in_and_out_adjustment),
        make_xml_file("INVENTORY_ADJUSTMENT", "out.xml", out_only_adjustment),
        make_xml_file("APPOINTMENT", "notes.xml", appointments),
        make_xml_file(
            "APAPPOINTMENT",
            "one.xml",
            '<appointment_list><appointment Direction="IN"/></appointment_list>',
        ),
        make_xml_file("ITEMINFO", "weights.xml", items),
        make_xml_file(
            "MANUALKPI", "kpis.xml", xml_element("manual_kpi", kpi_list=kpis)
        ),
        make_xml_file(
            "LOCATIONINFO",
            "no_units.xml",
            xml_element("location_master", location_info="<total_pp>1.5</total_pp>"),
        ),
        make_xml_file(
            "LOCATION_MASTER",
            "some_units.xml",
            partial_uom_locations,
            NOON + timedelta(seconds=1),
        ),
    ]


def _conflicting_versions() -> list[dict]:
    def make_location_file(
        name: str,
        site: str,
        created_day: int,
        modified_offset_days: int,
        count: int = 1,
    ) -> dict:
        entries = xml_element("location_info", location_id=name) * count
        content = xml_element(
            "location_master", entries, create_date=f"2023-11-0{created_day}T10:00:00"
        )
        return make_xml_file(
            "LOCATION_MASTER",
            f"{name}.xml",
            content,
            NOON + timedelta(modified_offset_days),
            site,
        )

    def make_manual_kpi_file(name: str, *customer_ids: str) -> dict:
        metrics = "<units>1</units>" + xml_element(
            "pallet_occupancy_details", occupancy=2
        ) * len(customer_ids)
        details = [
            xml_element("customer_details", customer_id=customer_id, current=metrics)
            for customer_id in customer_ids
        ]
        kpi = xml_element("kpi", *details, report_date="2023-11-05")
        return make_xml_file(
            "MANUAL_KPI", f"{name}.xml", xml_element("manual_kpi", kpi_list=kpi)
        )

    def appointment_xml(
        appointment_id: int, arrival: str = "", scheduled: str = "2023-11-06T08:00:00"
    ) -> str:
        fields = {
            "appointment_id": appointment_id,
            "customer_id": "C1",
            "load_type": "LIVE",
            "scheduled_date": scheduled,
        }
        return xml_element("appointment", **fields, arrival_date=arrival).replace(
            ">", ' direction="IN">', 1
        )

    appointments = [
        appointment_xml(1),
        appointment_xml(1, "2023-11-06T08:30:01"),
        appointment_xml(2, "2023-11-06T08:30:00"),
        appointment_xml(3),
        appointment_xml(4),
    ]
    appointments += [
        appointment_xml(5, "2023-11-06T08:00:00"),
        appointment_xml(6, scheduled="2023-11-19T00:00:00"),
    ]
    return [
        make_location_file("first", "A/NEWER", 2, -2),
        make_location_file("second", "A/NEWER", 3, 1),
        make_location_file("tied", "A/NEWER", 3, 1),
        make_location_file("current", "A/STALE", 3, -2),
        make_location_file("stale", "A/STALE", 2, 1),
        make_location_file("hidden", "A/EMPTY", 3, 1),
        make_location_file("empty", "A/EMPTY", 4, 2, count=0),
        make_manual_kpi_file("F1_C1_10", "C0"),
        make_manual_kpi_file("F1_C1_9", "", "C2", "C1"),
        make_manual_kpi_file("F1", "C1"),
        make_xml_file(
            "APPOINTMENT", "trucks.xml", xml_element("appointment_list", *appointments)
        ),
    ]


def edge_case_dock_events() -> list[dict]:
    """Build dock events for the appointments in `_conflicting_versions` from (appointment ID, event type, minutes after 09:00)."""
    events = [
        (1, "DOCKED", 0),
        (1, "DOCKED", 5),
        (1, "DEPARTED", 60),
        (1, "DEPARTED", 120.5),
        (1, "docked", -9),
    ]
    events += [
        (2, "DOCKED", 0),
        (2, "DEPARTED", 120),
        (2, "DEPRIORITIZED", 0),
        (3, "DEPARTED", 0),
    ]
    events += [
        (4, "DEPRIORITIZED", 0),
        (4, "DOCKED", None),
        (5, "DOCKED", 9),
        (5, "DEPARTED", 8),
        (None, "DOCKED", 0),
    ]
    return [
        {
            "source_system_code": "PWR",
            "facility_id": "F1",
            "appointment_id": appointment_id and str(appointment_id),
            "event_type": event_type,
            "event_date": (
                None
                if minutes is None
                else datetime(2023, 11, 6, 9) + timedelta(minutes=minutes)
            ),
        }
        for appointment_id, event_type, minutes in events
    ]


def make_workbook(rows: dict[int, list], shared_strings: bool = False) -> bytes:
    """Build an .xlsx file with the given rows on its first sheet. Cells set to None are omitted."""
    shared_string_items: list[str] = []

    def cell_xml(column: int, row: int, value) -> str:
        letters = ("", "A")[column // 26] + chr(ord("A") + column % 26)
        if not isinstance(value, str):
            return f'<c r="{letters}{row}"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{letters}{row}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_string_items.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{letters}{row}" t="s"><v>{len(shared_string_items) - 1}</v></c>'

    sheet = "".join(
        f'<row r="{row}">'
        + "".join(cell_xml(n, row, v) for n, v in enumerate(values) if v is not None)
        + "</row>"
        for row, values in rows.items()
    )
    base_uri = "http://schemas.openxmlformats.org"
    namespaces = f'xmlns="{base_uri}/spreadsheetml/2006/main" xmlns:r="{base_uri}/officeDocument/2006/relationships"'
    relationships = '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {namespaces}><sheets><sheet r:id="a"/></sheets></workbook>',
        )
        archive.writestr("xl/_rels/workbook.xml.rels", relationships)
        archive.writestr(
            "xl/worksheets/sheet1.xml",
            f"<worksheet {namespaces}><sheetData>{sheet}</sheetData></worksheet>",
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml",
                f"<sst {namespaces}>{''.join(shared_string_items)}</sst>",
            )
    return buffer.getvalue()


def edge_case_uploads() -> list[dict]:
    inventory_csv = (
        "TEMP,Report_Date,remark,uoms_weight_uom,current_pallets,current_cases,receipt_date,room,lpn\r\n"
        '2°C,20231105,x,KG,"1,5",#VALUE!,2023-03-12 02:30:00,"Hal ""B"", nord",007\r\n'
        "\r\n"
        ' a ,20231131,,,NaN,1d,2023-11-05,5" shelf,""\r\n'
        ',2023115,,,"1.234,5", 2 ,2023-11-05T01:00:00,"a"b,\\\r\n'
        "short\r\n"
        ",,,,,,,,\r\n"
    ).encode("latin1")
    inbound_csv = (
        "report_date,facility_id,inbound_pallets,uoms_weight_uom,document_no\n"
        + '20231105,F1,"-2,9",KG,1\n' * 2
    )
    header = [
        "CUSTOMER",
        None,
        "Site",
        "Commitment Type",
        "Contract Start",
        "Contract End",
        1,
        "Jan 2022",
    ]
    header += [
        "Average 2023",
        "Summary Year",
        "Hierarchy",
        "ParentH1",
        "Contract",
        "Reference-Tab Name",
        "Remark",
    ]
    sheet = {
        1: ["Title"],
        5: header,
        6: [
            'Ünï, "q"\nline ',
            "no header",
            "F1",
            "Fixed",
            44562,
            "1/31/2024",
            1,
            2.5,
            10,
            2023.0,
            "H",
            "P",
            7,
            "T",
        ],
        7: [None, "only without header"],
        9: ["x" * 300, None, None, "-", "2/30/2024", "TBD", "-", "12", 0.25, 1.5],
        10: [None] * 14 + ["only a remark"],
        11: ["", None, "F1", "Fixed", 44562.75, 1e12, None, 4],
    }
    workbook_dir = "fixed_commitments/"
    one_hour_later = NOON + timedelta(hours=1)
    return [
        make_landed_file("Flash_EU/20231105_Flash_INV_F1.csv", inventory_csv),
        make_landed_file("Flash_EU/20231105_Flash_IN_Dynamics.csv", inbound_csv),
        make_landed_file("Flash_EU/sub/2023_Flash_IN_F1.csv", "\n" + inbound_csv),
        make_landed_file(
            "Flash_EU/Raw_files/F1/20231105_Flash_OUT_F1.csv", "outbound_cases\n3"
        ),
        make_landed_file(
            "Flash_EU/Processed_files/20231105_Flash_IN_F1.csv", inbound_csv
        ),
        make_landed_file("Flash_EU/20231105_Long_OUT_F1.csv", "a,b\n1,2\n1,2,\n"),
        make_landed_file("Flash_EU/20231105_Empty_OUT_F1.csv", b""),
        make_landed_file("Flash_EU/20231105_Blank_OUT_F1.csv", "\r\n\n"),
        make_landed_file("Flash_EU/20231105_Header_OUT_F1.csv", "report_date\n"),
        make_landed_file("Flash_EU/20231105_Flash_STOCK_F1.csv", inbound_csv),
        make_landed_file("Flash_EU/20231105_Flash_IN_F1_copy.csv", inbound_csv),
        make_landed_file("Flash_EU/20231105_Flash_IN_F1.CSV", inbound_csv),
        make_landed_file("Flash_EU/___.csv", inbound_csv),
        make_landed_file("Flash_EU/", b""),
        make_landed_file("elsewhere/20231105_Flash_IN_F1.csv", inbound_csv),
        make_landed_file(
            f"{workbook_dir}November 2023-05-Plan A.xlsx",
            make_workbook(sheet),
            one_hour_later,
        ),
        make_landed_file(
            f"{workbook_dir}November 2023-05-Plan B.xlsx",
            make_workbook(sheet, shared_strings=True),
            one_hour_later,
        ),
        make_landed_file(
            f"{workbook_dir} Late  November 2023 - 6- two  words .xlsx",
            make_workbook({5: header}),
        ),
        make_landed_file(
            f"{workbook_dir}November 2023-07-no header.xlsx", make_workbook({6: ["x"]})
        ),
        make_landed_file(
            f"{workbook_dir}Raw_files/November/2023/01/cut/cut.xlsx",
            make_workbook(sheet)[:-30],
        ),
        make_landed_file(
            f"{workbook_dir}loaded/November 2023-01-done.xlsx",
            make_workbook(sheet),
            one_hour_later + timedelta(1),
        ),
        make_landed_file(
            f"{workbook_dir}November-05-one word.xlsx", make_workbook(sheet)
        ),
        make_landed_file(f"{workbook_dir}-.xlsx", b""),
        make_landed_file(
            f"{workbook_dir}November 2023-05-a-b.xlsx", make_workbook(sheet)
        ),
    ]


def body(program_id: str | None = "P1", **fields) -> str:
    payload = {
        "Agreement_Program_ID__c": program_id,
        "Facility_ID__c": "F1",
        "WMS_Number__c": "C1",
        **fields,
    }
    return json.dumps({"id": "e1", "detail": {"payload": payload}})


def make_events(*bodies: str, first_id: int = 1) -> list[dict]:
    """Build messages with sequential IDs and increasing `received_at` timestamps."""
    return [
        {
            "message_id": message_id,
            "received_at": NOON + timedelta(hours=message_id),
            "body": text,
        }
        for message_id, text in enumerate(bodies, first_id)
    ]


def edge_case_events() -> list[dict]:
    active_fields = {
        "Program_Status__c": "Active",
        "Committed_Unit_of_Measure__c": "Pallet",
    }
    rates = '[{"RATE_CODE": "A", "Amount": 1.50, "Tiers": [{"From_Qty": 5, "DISCOUNT_PCT": 2.5}, null]}, '
    rates += '{"UOM": "X"}, 3]'
    key_fields = (
        '"Agreement_Program_ID__c": "P7", "Facility_ID__c": 12, "WMS_Number__c": null'
    )
    numeric_fields = (
        ', "Commitment__c": 1.50, "A": 1e3, "B": -0, "A": 10000000000000000000001'
    )
    messages = make_events(
        body(
            **active_fields,
            Commitment__c=3,
            Rates_Payload__c=rates,
            Layer_Pick__c=True,
            Payment_Terms__c="Net 30",
        ),
        body(
            Payment_Terms__c=None,
            Layer_Pick__c="true",
            Site_Center__c='O\'Neil "|" \\ é\n😀' + "x" * 300,
        ),
        body(
            "P2",
            **active_fields,
            Commitment__c=1,
            Item_Family_Payload__c="",
            Remit_City__c="Q",
            Rates_Payload__c=rates,
        ),
        body(
            "P2",
            Rates_Payload__c=None,
            Extra={"D": {"Ee": {"P": {"A": {"B": 1}}}}, "None": {}},
            List=[1, "a"],
        ),
        body(
            "P3",
            Rates_Payload__c='{"Not": ["A", "List"]}',
            Item_Family_Payload__c='"Text"',
            WMS_Number__c="C2",
        ),
        body(
            "P3",
            **active_fields,
            Commitment__c=2.5,
            Facility_ID__c="F2",
            Site_Center__c="null",
            Payment_Terms__c="{}",
        ),
        body("p3", Rates_Payload__c="7", Facility_ID__c="", Site_Center__c="1.0|"),
        body("P4", Facility_ID__c="a/b=c %" + "é" * 300),
        body("P5")
        .replace("Facility_ID__c", "FACILITY_ID__C")
        .replace("Agreement", "agreement"),
        body("P6", payment_terms__c="first", PAYMENT_TERMS__C="last"),
        '{"detail": {"payload": {' + key_fields + numeric_fields + "}}}",
        json.dumps(json.loads(body("P8")), indent=2) + "\n",
        body("P10", **active_fields, Commitment__c=4, Facility_ID__c=None),
        body(None),
        body("P9", Rates_Payload__c='[{"cut": "of'),
        body("P9", Rates_Payload__c="[] trailing", Item_Family_Payload__c="{"),
        body("P9", Item_Family_Payload__c=[1]),
        body("P9", Item_Family_Payload__c='"unclosed'),
        '{"id": null, "message_id": "own", "odd key`": "x", "detail": {"payload": {"WMS_Number__c": "C1"}}}',
        '{"id": 5, "detail": {"payload": "{}"}}',
        '{"Detail": {"payload": {}}, "detail": [{"payload": {}}]}',
        "{}",
        "[" + body() + "]",
        body() + " x",
        body() + "," + body(),
        body()[:-1],
        body().replace('"', "'"),
        '{"a": 01}',
        "{1: 2}",
        '{"a": NaN}',
        "null",
        "",
    )
    out_of_order_message = {
        "message_id": 99,
        "received_at": NOON - timedelta(days=2),
        "body": body(Payment_Terms__c="old", Old="kept"),
    }
    same_timestamp_message = {
        **messages[1],
        "message_id": 0,
        "body": body(Payment_Terms__c="loses the tie"),
    }
    return [
        *messages,
        out_of_order_message,
        same_timestamp_message,
        {**messages[2], "message_id": 98},
    ]
