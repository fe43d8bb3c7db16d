"""Retention and compaction for stores written by long-running streams. Run only while the streams are idle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.programs.events import CHECKED_MESSAGES, QUARANTINE
from rimelake.plans.programs.flat_load import PROCESSED_MESSAGES, get_flat_table
from rimelake.plans.programs.landing import FORWARDED_MESSAGES, LANDED_PAYLOADS
from rimelake.plans.programs.staging import PROGRAM_STAGING
from rimelake.plans.programs.upserts import PROGRAM_DOCUMENTS, PROGRAM_ROWS
from rimelake.plans.progress import retire_loaded_folders
from rimelake.plans.uploads.flash import FLASH_JSON, FLASH_TABLE, PROCESSED_REPORTS
from rimelake.plans.uploads.routing import FLASH_AREA
from rimelake.plans.wms.consolidation import VERSIONS
from rimelake.plans.wms.conversion import PROCESSED_FILES, SILVER
from rimelake.plans.wms.documents import DOCUMENT_DETAILS, DOCUMENT_HEADERS
from rimelake.plans.wms.interfaces import INTERFACES, STAGED_INTERFACES
from rimelake.plans.wms.items import ITEM_MASTER
from rimelake.plans.wms.staging import LOAD_STATUS, staging_table
from rimelake.sources.store import Store, Table

# Each JSON source table, paired with the downstream tables loaded from it.
TABLE_CONSUMERS: Sequence[tuple[Table, Sequence[Table]]] = [
    (SILVER, [staging_table(name) for name in STAGED_INTERFACES]),
    (FLASH_JSON, [FLASH_TABLE]),
    (LANDED_PAYLOADS, [PROGRAM_STAGING]),
]

# Tables that accumulate one folder per batch.
TABLES_TO_COMPACT = [
    JOB_LOG,
    LOAD_STATUS,
    PROCESSED_FILES,
    FLASH_AREA.table,
    PROCESSED_REPORTS,
    FLASH_TABLE,
    QUARANTINE,
    CHECKED_MESSAGES,
    FORWARDED_MESSAGES,
    PROGRAM_STAGING,
    PROCESSED_MESSAGES,
    DOCUMENT_HEADERS,
    DOCUMENT_DETAILS,
    VERSIONS,
]
KEYED_TABLES = [PROGRAM_ROWS, PROGRAM_DOCUMENTS, ITEM_MASTER]


def run_store_maintenance(
    store: Store, cutoff_date: date, min_folders: int = 100
) -> None:
    """Retire loaded JSON folders dated before `cutoff_date`, and compact partitions with at least `min_folders` folders.

    No files are deleted. Unreferenced folders are listed by `Store.unused_folders`.
    """
    for source, targets in TABLE_CONSUMERS:
        with store.transaction() as transaction:
            for target in targets:
                retire_loaded_folders(transaction, source, target, cutoff_date)
    for table in (*TABLES_TO_COMPACT, get_flat_table(store.snapshot())):
        store.compact(table, min_folders)
    for interface in INTERFACES.keys() - STAGED_INTERFACES:
        store.compact(SILVER, min_folders, interface=interface)
    for keyed_table in KEYED_TABLES:
        with store.transaction() as transaction:
            keyed_table.compact(transaction, min_folders)
