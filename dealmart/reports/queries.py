"""Report entry points. Each queries ``folder``, which is a warehouse or a folder of raw Parquet extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.models.catalog import Catalog
from dealmart.models.deal_state import deal_outcomes, deal_stage_stays, deal_summaries
from dealmart.operators.reshape import union_by_name
from dealmart.reports import activities, deals, estimates, funnel, people, stages, value
from dealmart.sources.warehouse import Warehouse

# Default as-of timestamp for point-in-time reports.
REPORT_TIME = datetime(2025, 1, 1)


def monthly_sales_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count deals per month by stage reached and by type of activity completed."""
    catalog = Catalog.open(spark, folder)
    return funnel.monthly_funnel(
        catalog.deal_log,
        catalog["stg_activities"],
        catalog["dim_stages"],
        catalog["dim_activity_types"],
    )


def stage_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the advance rate and win rate for each stage."""
    return funnel.conversion_rates(
        funnel.stage_visits(Catalog.open(spark, folder).deal_log)
    )


def top_stage_paths(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the most common stage paths, separately for won, lost and open deals."""
    return funnel.top_paths(
        funnel.stage_visits(Catalog.open(spark, folder).deal_log), limit
    )


def lost_reason_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up lost deals by reason category, reason and stage, with subtotals and a grand total."""
    catalog = Catalog.open(spark, folder)
    return funnel.loss_rollup(
        deal_summaries(catalog.deal_log.tracking("created_at")),
        catalog["dim_lost_reasons"],
    )


def open_deals_daily(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Count the open deals in each stage at the end of each day."""
    return funnel.daily_open_deal_counts(
        Catalog.open(spark, folder).deal_log, first_day, last_day
    )


def stage_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize time in stage by quarter to identify bottlenecks."""
    return stages.duration_stats(deal_stage_stays(Catalog.open(spark, folder).deal_log))


def stage_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, share and mean time in stage for each stage transition."""
    return stages.transition_matrix(
        deal_stage_stays(Catalog.open(spark, folder).deal_log)
    )


def stage_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stage's win probability and the expected wins from its open deals."""
    return stages.win_probability(
        deal_stage_stays(Catalog.open(spark, folder).deal_log)
    )


def stale_open_deals(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    max_idle_days: int = 30,
) -> DataFrame:
    """Return open deals that are idle beyond the ``max_idle_days`` threshold, with their next planned activity."""
    catalog = Catalog.open(spark, folder)
    return deals.stale_deals(
        catalog.deal_log, catalog["stg_activities"], now, max_idle_days
    )


def deal_cohort_outcomes(
    spark: SparkSession, folder: str, horizons: Sequence[int] = (30, 60, 90, 180, 365)
) -> DataFrame:
    """Report wins and losses within each horizon for monthly cohorts of new deals."""
    return deals.cohort_outcomes(
        deal_outcomes(Catalog.open(spark, folder).deal_log.tracking("created_at")),
        horizons,
    )


def deal_close_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-to-close survival curve, treating open deals as right-censored."""
    return deals.close_survival(deal_outcomes(Catalog.open(spark, folder).deal_log))


def deal_effort_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize activity volume and time to first activity for won, lost and open deals."""
    catalog = Catalog.open(spark, folder)
    return deals.effort_by_outcome(
        deal_outcomes(catalog.deal_log), catalog["stg_activities"]
    )


def deal_value_changes(
    spark: SparkSession,
    folder: str,
    old_at: datetime = datetime(2024, 12, 11),
    new_at: datetime = REPORT_TIME,
) -> DataFrame:
    """Return each repriced deal's amount as of ``old_at`` and ``new_at``."""
    return value.value_changes(Catalog.open(spark, folder).custom_log, old_at, new_at)


def open_value_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the change in total open deal value from the start to the end of each month."""
    return value.monthly_waterfall(Catalog.open(spark, folder).custom_log)


def expected_value_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected revenue from each owner's open deals, weighted by stage win probability."""
    return value.expected_value(
        Catalog.open(spark, folder).custom_log, stage_win_probability(spark, folder)
    )


def channel_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return deal counts, win rate and won value for each lead channel."""
    catalog = Catalog.open(spark, folder)
    return value.channel_results(catalog.custom_log, catalog["stg_fields"])


def rep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each salesperson's activities and the outcomes of the deals they own."""
    catalog = Catalog.open(spark, folder)
    return people.scorecard(
        catalog["dim_users"], catalog["stg_activities"], deal_outcomes(catalog.deal_log)
    )


def rep_monthly_leaderboard(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return each month's top salespeople by deals won, with their previous month's win count."""
    catalog = Catalog.open(spark, folder)
    return people.monthly_leaderboard(
        deal_summaries(catalog.deal_log.tracking("owner_id")),
        catalog["dim_users"],
        limit,
    )


def owner_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Count deal handoffs between owners and the outcomes of those deals."""
    return people.handoffs(Catalog.open(spark, folder).deal_log)


def handoff_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank over the handoff graph to identify the owners the team depends on."""
    return people.handoff_page_rank(owner_handoffs(spark, folder))


def owner_peak_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each salesperson's peak and current number of open deals."""
    return people.peak_workload(Catalog.open(spark, folder).deal_log)


def win_credit_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Split credit for won deals among their owners in proportion to ownership duration."""
    return people.win_credit(Catalog.open(spark, folder).deal_log)


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster user accounts by shared email to find those that likely belong to the same person."""
    return people.identity_clusters(Catalog.open(spark, folder)["stg_users"])


def rep_rolling_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each salesperson's daily activity with one-week and four-week rolling metrics."""
    return activities.rolling_activity(Catalog.open(spark, folder)["stg_activities"])


def activity_mix_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dashboard cube of activity totals by month, type and completion status."""
    catalog = Catalog.open(spark, folder)
    return activities.activity_cube(
        catalog["stg_activities"], catalog["dim_activity_types"]
    )


def activities_by_deal_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Count activities by deal stage, including how many belong to the deal's owner."""
    catalog = Catalog.open(spark, folder)
    return activities.activity_counts_by_stage(
        catalog["stg_activities"], catalog.deal_log
    )


def overdue_activity_backlog(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count each salesperson's overdue activities by age, including how many are still relevant."""
    catalog = Catalog.open(spark, folder)
    return activities.overdue_backlog(catalog["stg_activities"], catalog.deal_log, now)


def approx_active_deals(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate active deals and users per month and year."""
    catalog = Catalog.open(spark, folder)
    sketches = estimates.build_monthly_sketches(
        catalog["stg_deal_changes"], catalog["stg_activities"]
    )
    return estimates.estimate_active_by_period(
        Warehouse(spark, warehouse_dir).store("monthly_activity_sketches", sketches)
    )


def approx_deal_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of deal age on entry to each stage."""
    return estimates.estimate_age_quantiles(Catalog.open(spark, folder).deal_log)


def approx_heavy_keys(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter deal and user ids in the logs, such as those from runaway integrations or shared accounts."""
    catalog = Catalog.open(spark, folder)
    sources = {
        "change_deal": catalog["stg_deal_changes"].select("deal_id"),
        "activity_deal": catalog["stg_activities"].select("deal_id"),
        "activity_user": catalog["stg_activities"].select("user_id"),
    }
    return union_by_name(
        estimates.find_heavy_hitters(ids, min_share).select(
            F.lit(source).alias("source"), "*"
        )
        for source, ids in sources.items()
    )
