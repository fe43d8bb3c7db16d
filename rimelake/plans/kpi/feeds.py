"""Feeds that supplement the system and manual KPIs: customer WMS, leased rooms and auxiliary services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_DAY_KEY, SITE_KEY
from rimelake.sources.tables import Inputs

# Feed name -> (staging table, key columns in addition to day and account), in order of precedence.
FEEDS = {
    "customer_wms": ("cwms_kpi_stg", []),
    "lease": ("lease_kpi_stg", ["room_id"]),
    "auxiliary": ("aux_kpi_stg", ["service_code"]),
}


def get_latest_records(
    staged: DataFrame, extra_keys: Sequence[str], scope: Scope = Scope()
) -> DataFrame:
    """Return the latest record per day, account and `extra_keys`, breaking ties by highest `record_id`.

    Records with a null `last_update_date` are treated as oldest. Site codes are trimmed and the
    `extra_keys` columns are uppercased before deduplication.
    """
    normalized = staged.withColumns(
        {name: F.trim(name) for name in SITE_KEY}
        | {name: F.upper(name) for name in extra_keys}
    )
    latest = F.max_by(F.struct("*"), F.struct("last_update_date", "record_id")).alias(
        "latest"
    )
    return (
        scope.restrict(normalized)
        .groupBy(*ACCOUNT_DAY_KEY, *extra_keys)
        .agg(latest)
        .select("latest.*")
    )


def read_latest_feeds(inputs: Inputs, scope: Scope = Scope()) -> dict[str, DataFrame]:
    """Return the latest records of each feed available in `inputs`, keyed by feed name."""
    return {
        name: get_latest_records(inputs.table(table), extra_keys, scope)
        for name, (table, extra_keys) in FEEDS.items()
        if inputs.has(table)
    }
