"""Pure-Python reference implementations of the program jobs, parsing messages sequentially with the json module."""

from __future__ import annotations

import json
from collections import Counter

from rimelake.plans.programs.events import (
    BOOLEAN_KEYS,
    NESTED_JSON_KEYS,
    REMIT_KEYS,
    TEXT_KEYS,
)
from tests.support.plain_values import (
    date_range,
    groups,
    parse_integer,
    pick,
    parse_quantity,
)
from tests.support.tables import read_table

ID = "agreement_program_id__c"
FACILITY = "facility_id__c"
CUSTOMER = "wms_number__c"
NESTED_PAYLOAD_KEYS = ["rates_payload__c", "item_family_payload__c"]
MALFORMED = object()


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def loads(text: str):
    try:
        return json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return MALFORMED


def dumps(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dumps(key)}:{dumps(child)}" for key, child in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dumps, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else dumps(value)


def _lowercase_keys(value):
    if isinstance(value, dict):
        return {key.lower(): _lowercase_keys(child) for key, child in value.items()}
    return (
        [_lowercase_keys(child) for child in value]
        if isinstance(value, list)
        else value
    )


def _instance_or_none(value, kind):
    return value if isinstance(value, kind) else None


def parse_messages(folder):
    for row in sorted(
        read_table(folder, "program_events"),
        key=lambda row: (row["received_at"], row["message_id"]),
    ):
        document = _instance_or_none(loads(row["body"]), dict)
        payload = _instance_or_none(
            (_instance_or_none((document or {}).get("detail"), dict) or {}).get(
                "payload"
            ),
            dict,
        )
        fields = _lowercase_keys(payload or {})
        for key in NESTED_PAYLOAD_KEYS:
            if fields.get(key) not in (None, ""):
                fields[key] = (
                    _lowercase_keys(loads(fields[key]))
                    if type(fields[key]) is str
                    else MALFORMED
                )
        errors = [("not_json", None)] * (document is None) + [("no_payload", None)] * (
            payload is None
        )
        errors += [
            ("bad_inner_json", key)
            for key in NESTED_PAYLOAD_KEYS
            if fields.get(key) is MALFORMED
        ]
        errors += [
            ("missing_key", key) for key in (FACILITY, CUSTOMER) if key not in fields
        ]
        errors += [("missing_key", ID)] * (fields.get(ID) is None)
        reason, field = [*errors, (None, None)][0]
        yield dict(
            row,
            document=document,
            payload=payload or {},
            fields=fields,
            reason=reason,
            field=field,
        )


def _well_formed_messages(folder):
    return [
        message for message in parse_messages(folder) if message["document"] is not None
    ]


def _group_by_program(folder):
    valid_messages = [
        {**m, ID: as_text(m["fields"][ID])}
        for m in parse_messages(folder)
        if not m["reason"]
    ]
    return groups(valid_messages, ID)


def _text_or_default(value, default):
    return default if value is None else as_text(value)


def program_event_quarantine(folder):
    return [
        pick(m, "message_id", "received_at", "reason", "field", "body")
        for m in parse_messages(folder)
        if m["reason"]
    ]


def program_event_landing(folder):
    for message in _well_formed_messages(folder):
        facility = _text_or_default(
            message["payload"].get("Facility_ID__c"), "unknown_FacilityID"
        )
        received_at = message["received_at"]
        yield {
            "message_id": message["message_id"],
            "event_id": _text_or_default(
                message["document"].get("id"), "unknown_event_id"
            ),
            "facility_id": facility,
            "landing_day": received_at.date(),
            "landing_key": f"{received_at:%Y/%m/%d}/{facility}/{facility}_{received_at:%Y%m%d%H%M%S}.json",
            "payload_fields": len(message["payload"]),
        }


def program_queue_messages(folder):
    for message in _well_formed_messages(folder):
        yield {
            "message_id": message["message_id"],
            "sfdc_customer_number": as_text(
                message["payload"].get("SFDC_Customer_Number__c", "N/A")
            ),
            "agreement_program_id": as_text(
                message["payload"].get("Agreement_Program_ID__c", "N/A")
            ),
        }


def program_staging_load(folder):
    for message in _well_formed_messages(folder):
        yield {
            "message_id": message["message_id"],
            **{
                key.lower(): as_text(message["payload"].get(key))
                for key in TEXT_KEYS + NESTED_JSON_KEYS
            },
            **{
                key.lower(): _instance_or_none(message["payload"].get(key), bool)
                for key in BOOLEAN_KEYS
            },
        }


def program_key_uniqueness(folder):
    staged = [
        message | row
        for message, row in zip(
            _well_formed_messages(folder), program_staging_load(folder)
        )
    ]
    for key, rows in groups(staged, ID):
        if key[ID] is not None and len(rows) > 1:
            yield {
                **key,
                "row_count": len(rows),
                "distinct_bodies": len(groups(rows, "body")),
                "secondary_keys": len(groups(rows, FACILITY, CUSTOMER)),
                "first_received_at": rows[0]["received_at"],
                "last_received_at": rows[-1]["received_at"],
            }


def program_daily_load_report(folder):
    received_counts = Counter(
        message["received_at"].date() for message in parse_messages(folder)
    )
    landing_rows = list(program_event_landing(folder))
    for day in date_range(received_counts):
        loaded_facility_ids = [
            row["facility_id"] for row in landing_rows if row["landing_day"] == day
        ]
        yield {
            "load_day": day,
            "records_loaded": len(loaded_facility_ids),
            "invalid_bodies": received_counts[day] - len(loaded_facility_ids),
            "facilities": len(set(loaded_facility_ids)),
            "records_to_date": sum(row["landing_day"] <= day for row in landing_rows),
            "outcome": "loaded" if loaded_facility_ids else "no_files",
        }


def program_replace_upsert(folder):
    for _, messages in _group_by_program(folder):
        fields = messages[-1]["fields"]
        yield {
            **{
                key.lower(): as_text(fields.get(key.lower()))
                for key in TEXT_KEYS + REMIT_KEYS
            },
            **{
                key: "[]" if fields.get(key) is None else dumps(fields[key])
                for key in NESTED_PAYLOAD_KEYS
            },
            **{
                key.lower(): _instance_or_none(fields.get(key.lower()), bool)
                for key in BOOLEAN_KEYS
            },
            "rate_count": len(
                _instance_or_none(fields.get(NESTED_PAYLOAD_KEYS[0]), list) or []
            ),
            "last_message_id": messages[-1]["message_id"],
            "first_received_at": messages[0]["received_at"],
        }


def _apply_patches(folder):
    for key, messages in _group_by_program(folder):
        yield key, {
            name: (value, m["message_id"])
            for m in messages
            for name, value in m["fields"].items()
        }


def program_patch_upsert(folder):
    for key, document in _apply_patches(folder):
        for name, (value, message_id) in document.items():
            yield {
                **key,
                "field": name,
                "value": None if isinstance(value, (list, dict)) else as_text(value),
                "list_length": len(value) if isinstance(value, list) else None,
                "message_id": message_id,
            }


def program_rates_decode(folder):
    def as_dict_list(value):
        return [
            _instance_or_none(item, dict) or {}
            for item in _instance_or_none(value, list) or []
        ]

    for key, document in _apply_patches(folder):
        rates, message_id = document.get(NESTED_PAYLOAD_KEYS[0], (None, None))
        for rate_pos, rate in enumerate(as_dict_list(rates), 1):
            for tier_pos, tier in list(
                enumerate(as_dict_list(rate.get("tiers")), 1)
            ) or [(0, {})]:
                yield {
                    **key,
                    "rate_pos": rate_pos,
                    "tier_pos": tier_pos,
                    "message_id": message_id,
                    "rate_code": rate.get("rate_code"),
                    "uom": rate.get("uom"),
                    "amount": parse_quantity(rate.get("amount")),
                    "from_qty": parse_integer(tier.get("from_qty")),
                    "discount_pct": parse_quantity(tier.get("discount_pct")),
                }


def _current_programs(folder):
    for _, document in _apply_patches(folder):
        values = {name: as_text(value) for name, (value, _) in document.items()}
        yield values | {
            "facility_id": values[FACILITY],
            "customer_id": values[CUSTOMER],
        }


def program_account_lookup(folder):
    programs = list(_current_programs(folder))
    for key, _ in groups(
        read_table(folder, "customerinfo"), "facility_id", "customer_id"
    ):
        if key["customer_id"] != "-":
            for program in [
                program for program in programs if pick(program, *key) == key
            ] or [{}]:
                yield key | {
                    name: program.get(name)
                    for name in (ID, "program_status__c", "payment_terms__c")
                }


def program_commitment_vs_occupancy(folder):
    active_programs = [
        program
        for program in _current_programs(folder)
        if (
            program.get("program_status__c"),
            program.get("committed_unit_of_measure__c"),
        )
        == ("Active", "Pallet")
        and None
        not in (
            parse_integer(program.get("commitment__c")),
            program[FACILITY],
            program[CUSTOMER],
        )
    ]
    occupancy = Counter()
    for row in read_table(folder, "inventory_consolidated"):
        if row["ref_type"] == "STORAGE" and row["actual_rcpt_ship_date"]:
            daily_key = (
                row["facility_id"],
                row["customer_id"],
                row["actual_rcpt_ship_date"].date(),
            )
            occupancy[daily_key] += row["billing_occupancy_count_calc"] or 0
    for key, programs in groups(active_programs, "facility_id", "customer_id"):
        committed = sum(int(program["commitment__c"]) for program in programs)
        daily_totals = [
            total
            for daily_key, total in occupancy.items()
            if daily_key[:2] == tuple(key.values())
        ]
        yield {
            **key,
            "programs": len(programs),
            "committed": committed,
            "stock_days": len(daily_totals),
            "days_over": sum(total > committed for total in daily_totals),
            "peak_occupancy": max(daily_totals, default=None),
            "avg_occupancy": (
                float(sum(daily_totals)) / len(daily_totals) if daily_totals else None
            ),
        }


def program_json_flatten_load(folder):
    def flatten(value, path):
        if not isinstance(value, dict):
            return [(path[1:].lower(), as_text(value))]
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten(child, f"{path}.{key}")
        ]

    for message in _well_formed_messages(folder):
        for name, value in dict(flatten(message["document"], "")).items():
            if value is not None:
                yield {
                    "message_id": message["message_id"],
                    "column_name": name,
                    "value": value[:256],
                }
