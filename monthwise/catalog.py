"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from monthwise.plans.dashboard import (
    charts,
    controls,
    correlations,
    kpis,
    monthly,
    selections,
)
from monthwise.plans.etl import (
    exports,
    feeds,
    ingest,
    loads,
    panels,
    patches,
    refresh,
    splicing,
    upkeep,
)
from monthwise.plans.models import (
    clusters,
    employment_forecast,
    factor,
    outperformance,
    regression,
    significance,
    trend,
    unemployment_forecast,
)
from monthwise.plans.quality import files, folders, labour_feed, price_feed, stored
from monthwise.plans.research import (
    employment,
    jobs_and_markets,
    lookalikes,
    performance,
    releases,
)
from monthwise.streaming import latest, monitoring, tables

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest.ingest_headline,
        ingest.ingest_sectors,
        ingest.ingest_equities,
        ingest.ingest_equities_wide,
        loads.load_equities,
        loads.load_headline,
        loads.load_sectors,
        loads.load_all_tables,
        loads.load_csv_folder,
        loads.load_to_database,
        refresh.nightly_refresh,
        refresh.refresh_watchlist,
        refresh.refresh_change_set,
        refresh.refresh_through_csv,
        panels.refresh_from_panel_files,
        feeds.series_flatten,
        feeds.daily_price_scan,
        feeds.unpivot_prices,
        feeds.daily_returns,
        feeds.month_end_quotes,
        splicing.spliced_price_history,
        patches.refresh_prices_only,
        patches.register_ticker_months,
        exports.sorted_csv_export,
        exports.database_round_trip,
        upkeep.maintain_warehouse,
        controls.dashboard_controls,
        correlations.correlation_snapshot,
        correlations.jobs_return_correlation,
        correlations.align_three_way,
        correlations.feeds_to_snapshot,
        kpis.kpi_summary,
        kpis.kpi_labels,
        charts.rate_vs_benchmark,
        charts.sector_vs_etf,
        selections.window_availability,
        selections.selection_kpis,
        selections.selection_correlations,
        monthly.parameterized_query,
        monthly.monthly_equities,
        monthly.employment_growth,
        monthly.latest_values,
        files.profile_equity_files,
        files.csv_faulty_lines,
        files.order_check,
        folders.profile_csv_folder,
        labour_feed.response_status,
        labour_feed.observation_audit,
        labour_feed.series_vintages,
        labour_feed.point_in_time_series,
        labour_feed.revision_summary,
        price_feed.duplicate_keys,
        price_feed.price_restatements,
        price_feed.approx_feed_coverage,
        price_feed.download_audit,
        price_feed.screen_price_feed,
        stored.table_overview,
        stored.null_profile,
        stored.series_coverage,
        stored.series_head_and_tail,
        stored.missing_months,
        stored.stored_return_audit,
        stored.mapping_audit,
        stored.sector_name_history,
        stored.ticker_spellings,
        employment.employment_index,
        employment.employment_deltas,
        employment.employment_contractions,
        employment.seasonal_adjustment,
        performance.latest_momentum,
        performance.momentum_history,
        performance.momentum_leaders,
        performance.annual_returns,
        performance.returns_by_rate_regime,
        performance.approx_return_quantiles,
        performance.fund_drawdowns,
        jobs_and_markets.rolling_jobs_correlation,
        jobs_and_markets.lead_lag_correlation,
        jobs_and_markets.sector_breakdown,
        jobs_and_markets.market_and_jobs_breadth,
        jobs_and_markets.jobs_rotation_backtest,
        releases.release_day_reaction,
        lookalikes.best_matching_sectors,
        lookalikes.approx_similar_funds,
        lookalikes.comovement_groups,
        significance.correlation_significance,
        trend.employment_trend,
        factor.common_jobs_factor,
        clusters.fund_clusters,
        regression.fund_factor_regression,
        employment_forecast.employment_forecast,
        outperformance.outperformance_model,
        unemployment_forecast.unemployment_forecast,
        tables.stream_refresh_tables,
        tables.stream_landing_to_database,
        tables.stream_load_files,
        latest.stream_month_to_date,
        latest.stream_labour_deltas,
        monitoring.stream_dedupe_prices,
        monitoring.stream_response_health,
    )
}

# These jobs are no-ops without a warehouse, so running them without one is a usage error.
WAREHOUSE_JOBS = frozenset({upkeep.maintain_warehouse})
