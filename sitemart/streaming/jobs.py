"""Streaming job definitions. Their results are independent of row order and batching."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

from sitemart.functions.dates import utc_date
from sitemart.functions.numbers import ratio, total
from sitemart.incremental.tables import (
    GroupSummaryTable,
    ChangelogTable,
    UpsertTable,
    QuarantineTable,
    RunningTotalsTable,
    StoredTable,
)
from sitemart.model.sources import (
    COSTS,
    INCIDENTS,
    PROGRESS,
    PROJECTS,
    TRANSACTIONS,
    USAGE,
)
from sitemart.model.spec import ORDER_COLUMN, RECEIVED_AT_COLUMN, Source
from sitemart.operators.aggregate import summarize
from sitemart.operators.joins import left_join_lookup, union_all
from sitemart.plans.cleaning import REJECTED, apply_load_transforms, filter_valid_rows
from sitemart.reports.views import BUDGET_VS_ACTUAL, DELAY_RISK
from sitemart.storage.snapshots import SnapshotTransaction
from sitemart.streaming.feeds import FeedJob


class ProgressIngest(FeedJob):
    """Maintain the current valid report for each project and day, and quarantine invalid rows."""

    sources = (PROGRESS,)
    reports = ChangelogTable(PROGRESS)
    quarantine = QuarantineTable(PROGRESS)
    tables = (reports, quarantine)

    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        self.reports.upsert(txn, batch_df)
        self.quarantine.add(txn, batch_df)

    def result(self) -> DataFrame:
        return apply_load_transforms(
            filter_valid_rows(self.reports.rows(self.store.latest())), PROGRESS
        ).selectExpr(
            *PROGRESS.record_key,
            ORDER_COLUMN,
            "planned_progress_pct",
            "actual_progress_pct",
            "schedule_variance_pct",
            "workers_on_site",
            "weather",
            "delay_hours",
        )

    def quarantined(self) -> DataFrame:
        return self.quarantine.rows(self.store.latest())


class BudgetTracker(FeedJob):
    """Track each project's spend against budget. A correction retracts the old row's amounts."""

    sources = (COSTS,)
    costs = ChangelogTable(COSTS)
    spend = RunningTotalsTable(
        "project_spend",
        "project_id string",
        amounts=("planned_cost_myr", "actual_cost_myr", "budget_variance_myr"),
    )
    tables = (costs, spend)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        projects: DataFrame,
        partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, partitions)
        self._projects = projects

    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        self.spend.add(
            txn,
            apply_load_transforms(
                filter_valid_rows(self.costs.upsert(txn, batch_df)), COSTS
            ),
        )

    def result(self) -> DataFrame:
        """Compute the budget view from per-project totals.

        The view only sums cost rows, so pre-aggregated input gives the same result.
        """
        spend_df = self.spend.rows(self.store.latest())
        return BUDGET_VS_ACTUAL.over_sources(
            {COSTS: spend_df, PROJECTS: self._projects}
        )


class DelayRiskTracker(FeedJob):
    """Track each project's delay risk, using the previous report if the latest is retracted."""

    sources = (PROGRESS,)
    reports = ChangelogTable(PROGRESS)
    ratings = GroupSummaryTable(
        "ratings",
        "project_id string, project_name string, assessment_date date, "
        "actual_progress_pct decimal(6,2), schedule_variance_pct decimal(7,2), "
        "delay_hours decimal(28,2), delay_risk string",
        key=("project_id",),
    )
    tables = (reports, ratings)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        projects: DataFrame,
        partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, partitions)
        self._projects = projects

    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        def compute_delay_risk(projects: DataFrame) -> DataFrame:
            progress_df = apply_load_transforms(
                filter_valid_rows(self.reports.rows_in(txn, projects)), PROGRESS
            )
            return DELAY_RISK.over_sources(
                {PROGRESS: progress_df, PROJECTS: self._projects}
            )

        self.ratings.refresh(
            txn,
            filter_valid_rows(self.reports.upsert(txn, batch_df)),
            compute_delay_risk,
        )

    def result(self) -> DataFrame:
        return self.ratings.rows(self.store.latest())


class WeeklyEquipmentHours(FeedJob):
    """Aggregate machine hours and fuel by project and week.

    Weeks start on Monday and accept late data indefinitely.
    """

    sources = (USAGE,)
    usage = ChangelogTable(USAGE, "week_start date")
    machine_weeks = RunningTotalsTable(
        "machine_weeks",
        "project_id string, week_start date, equipment_id string",
        amounts=("operating_hours", "idle_hours", "fuel_consumed_litres"),
        partition_by=("project_id", "week_start"),
    )
    weeks = GroupSummaryTable(
        "weeks",
        "project_id string, week_start date, usage_rows bigint, machine_count bigint, "
        "operating_hours decimal(28,2), idle_hours decimal(28,2), "
        "fuel_consumed_litres decimal(28,2)",
        key=("project_id", "week_start"),
    )
    tables = (usage, machine_weeks, weeks)

    def transform(self, feeds: Mapping[Source, DataFrame]) -> DataFrame:
        return feeds[USAGE].withColumn("week_start", trunc("usage_date", "week"))

    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        def aggregate_weeks(weeks_df: DataFrame) -> DataFrame:
            return summarize(
                self.machine_weeks.rows_in(txn, weeks_df),
                self.weeks.key,
                usage_rows="sum(row_count)",
                machine_count="count(equipment_id)",
                **{amount: total(amount) for amount in self.machine_weeks.amounts},
            )

        changes_df = apply_load_transforms(
            filter_valid_rows(self.usage.upsert(txn, batch_df)), USAGE
        )
        self.machine_weeks.add(txn, changes_df)
        self.weeks.refresh(txn, changes_df, aggregate_weeks)

    def result(self) -> DataFrame:
        return self.weeks.rows(self.store.latest())


class RejectMonitor(FeedJob):
    """Count invalid and late rows per feed and UTC arrival date, including resent rows."""

    sources = TRANSACTIONS
    days = StoredTable(
        "days",
        "source_name string, received_date date, row_count bigint, invalid_rows bigint, "
        "late_rows bigint, invalid_ratio double, alert boolean",
        key=("source_name", "received_date"),
    )
    tables = (days,)
    # At four rows per calendar day, the table is small enough to overwrite after every batch.
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alert_ratio: float = 0.05,
        late_after_days: int = 7,
    ) -> None:
        super().__init__(spark, folder, partitions=1)
        self._alert_ratio = alert_ratio
        self._late_after_days = late_after_days

    def transform(self, feeds: Mapping[Source, DataFrame]) -> DataFrame:
        received_df = union_all(
            feed_df.selectExpr(
                f"'{source.name}' AS source_name",
                f"{utc_date(RECEIVED_AT_COLUMN)} AS received_date",
                f"{source.date_column} AS own_date",
                REJECTED,
            )
            for source, feed_df in feeds.items()
        )
        daily_counts_df = summarize(
            received_df,
            ["source_name", "received_date"],
            row_count="count(*)",
            invalid_rows=f"count_if({REJECTED})",
            late_rows=f"count_if(datediff(received_date, own_date) > {self._late_after_days})",
        )
        invalid_ratio = expr(ratio("invalid_rows", "row_count"))
        return daily_counts_df.withColumns(
            {
                "invalid_ratio": invalid_ratio,
                "alert": invalid_ratio >= self._alert_ratio,
            }
        )

    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        txn.drop_partitions(self.days.name, [0])
        self.days.append(txn, batch_df)

    def result(self) -> DataFrame:
        return self.days.rows(self.store.latest())


class IncidentAlerts(FeedJob):
    """Raise one alert per incident that any valid record has marked as reportable.

    Each incident's rows are aggregated in Spark's state store. The alert log records an incident
    when first flagged; the state table tracks later corrections, which may withdraw the alert.
    """

    sources = (INCIDENTS,)
    log = StoredTable(
        "alert_log",
        "incident_id string, project_id string, site_id string, city string, severity string, "
        "incident_date date, first_flagged_at timestamp",
        key=("incident_id",),
    )
    states = UpsertTable(
        "alert_states",
        f"{log.schema}, withdrawn boolean, rows_seen bigint",
        key=("incident_id",),
        order="rows_seen",
    )
    tables = (log, states)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sites: DataFrame,
        partitions: int | None = None,
    ) -> None:
        super().__init__(spark, folder, partitions)
        self._sites = sites

    def transform(self, feeds: Mapping[Source, DataFrame]) -> DataFrame:
        incidents_df = feeds[INCIDENTS].selectExpr(
            "*", f"reportable IS TRUE AND NOT {REJECTED} AS alarming"
        )
        details_expr = "struct(project_id, site_id, severity, incident_date)"
        return summarize(
            incidents_df,
            ["incident_id"],
            flagged=f"max_by({details_expr}, if(alarming, {ORDER_COLUMN}, NULL))",
            first_flagged_at=f"min(if(alarming, {RECEIVED_AT_COLUMN}, NULL))",
            withdrawn=f"NOT max_by(alarming, {ORDER_COLUMN})",
            rows_seen="count(*)",
        ).dropna(subset="first_flagged_at")

    def update(self, txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        alerts_df = left_join_lookup(
            batch_df.select("*", "flagged.*"), self._sites, "site_id", "city"
        )
        self.log.append_unseen(txn, self.states.append(txn, alerts_df))

    def result(self) -> DataFrame:
        return self.states.rows(self.store.latest()).drop("rows_seen")

    def alert_log(self) -> DataFrame:
        """Return one row per alerted incident, as of the time its alert was raised."""
        return self.log.rows(self.store.latest())
