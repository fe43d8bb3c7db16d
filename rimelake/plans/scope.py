"""Define the report dates and sites that a run processes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions.dates import head_office_yesterday
from rimelake.operators.joins import Lookup
from rimelake.plans.job_log import DELETE, Job
from rimelake.sources.schemas import SITE_DAY_KEY
from rimelake.sources.store import Snapshot, Table, parse_partition_values

Site = tuple[str, str]


@dataclass(frozen=True)
class Scope:
    """A selection of report dates and sites. `Scope()` selects everything.

    By default, a KPI merge preserves existing rows that are missing from the run's output. If `withdraws`
    is set, that run's metrics are cleared from those rows. This is required when movements can be retracted.
    """

    days: frozenset[date] | None = None
    site: Site | None = None
    site_days: Lookup | None = None
    withdraws: bool = False

    @classmethod
    def of_days(cls, days: Iterable[date], site: Site | None = None) -> Scope:
        return cls(frozenset(days), site)

    @classmethod
    def between(
        cls, start_date: date, end_date: date, site: Site | None = None
    ) -> Scope:
        """Create a scope from `start_date` to `end_date`, inclusive."""
        if end_date < start_date:
            raise ValueError(
                f"The range ends on {end_date}, before it starts on {start_date}."
            )
        return cls.of_days(
            (
                start_date + timedelta(n)
                for n in range((end_date - start_date).days + 1)
            ),
            site,
        )

    @classmethod
    def yesterday(cls) -> Scope:
        return cls.of_days([head_office_yesterday()])

    @classmethod
    def of_site_days(cls, df: DataFrame) -> Scope:
        """Create a scope from the distinct (report date, site) pairs in `df`."""
        site_days = Lookup(df.select(*SITE_DAY_KEY).distinct(), SITE_DAY_KEY)
        days = site_days.rows.select(F.collect_set("report_date")).first()[0]
        return cls(frozenset(days), site_days=site_days)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `report_date` and site are in scope."""
        df = self._restrict_site(df)
        if self.days is not None:
            df = df.filter(self._on_days(F.col("report_date")))
        return self.site_days.join_onto(df, "left_semi") if self.site_days else df

    def partner_filter(
        self, scoped_df: DataFrame, id_column: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a pre-join filter for tables joined to `scoped_df` on site and ID, regardless of their dates.

        Each source system assigns its own document IDs, so the filter keeps the min-to-max ID range per
        system and never drops a matching row. The bounds are literals, so when IDs increase over time,
        predicate pushdown lets a run covering a few days skip the history it does not need.
        """
        if self.days is None:
            return self._restrict_site
        in_range = F.lit(False)
        id_bounds_df = scoped_df.groupBy("source_system_code").agg(
            F.min(id_column), F.max(id_column)
        )
        for source_system, min_id, max_id in id_bounds_df.collect():
            in_range |= (F.col("source_system_code") == source_system) & F.col(
                id_column
            ).between(min_id, max_id)
        return lambda df: self._restrict_site(df).filter(in_range)

    def replace_slice(
        self,
        job: Job,
        table: Table,
        df: DataFrame,
        count_conditions: Mapping[str, Column] | None = None,
    ) -> dict[str, int]:
        """Overwrite the in-scope rows of a table partitioned by `report_date` with `df`.

        Other partitions are unchanged. Log the deleted row count. Return the `inserted` count and
        the number of inserted rows that match each condition in `count_conditions`.
        """
        transaction = job.transaction
        folders = self.folders(transaction, table)
        df = df.withColumn("_is_new", F.lit(True))
        deleted_count = 0
        if folders:
            existing_df = transaction.read(table, folders)
            deleted_count = self.restrict(existing_df).count()
            df = df.unionByName(self.other_sites(existing_df), allowMissingColumns=True)
        new_row_conditions = {
            name: F.col("_is_new") & condition
            for name, condition in (count_conditions or {}).items()
        }
        write_result = transaction.replace(
            table, df, folders, {"inserted": F.col("_is_new"), **new_row_conditions}
        )
        job.log(
            "Deleted the earlier rows of these days and sites",
            DELETE,
            table,
            deleted_count,
        )
        return write_result.counts

    def folders(self, snapshot: Snapshot, table: Table) -> list[str]:
        """Return the folders for the scope's dates in a table partitioned by `report_date`."""
        if self.days is None:
            return snapshot.folders(table)
        iso_dates = {day.isoformat() for day in self.days}
        return [
            folder
            for folder in snapshot.folders(table)
            if parse_partition_values(folder)["report_date"] in iso_dates
        ]

    def other_sites(self, df: DataFrame) -> DataFrame:
        """Return the out-of-scope rows of `df`, which must already be filtered to the scope's dates."""
        if self.site_days:
            return self.site_days.join_onto(df, "left_anti")
        return df.filter(~self._at_site()) if self.site else df.limit(0)

    def _restrict_site(self, df: DataFrame) -> DataFrame:
        return df.filter(self._at_site()) if self.site else df

    def _at_site(self) -> Column:
        source_system, facility_id = self.site
        return F.col("source_system_code").eqNullSafe(source_system) & F.col(
            "facility_id"
        ).eqNullSafe(facility_id)

    def _on_days(self, date_column: Column) -> Column:
        """Build a date range predicate for data skipping, adding an IN filter if the dates are not contiguous."""
        if not self.days:
            return F.lit(False)
        start_date = min(self.days)
        end_date = max(self.days)
        in_range = date_column.between(start_date, end_date)
        return (
            in_range
            if len(self.days) > (end_date - start_date).days
            else in_range & date_column.isin(sorted(self.days))
        )
