"""Job registry, grouped by topic. The CLI exposes each job under its function name."""

from reelmart.loads import (
    accounts,
    compaction,
    database,
    dimensions,
    extracts,
    fact_text,
    full,
    members,
    placeholders,
    purchases,
    resumable,
    update,
    weekly,
)
from reelmart.models import forecast, loyalty, prices, recommend
from reelmart.plans import (
    audits,
    channels,
    cinemas,
    customers,
    estimates,
    movies,
    reports,
    script,
    suite,
    trends,
)
from reelmart.streaming import ingest, spells, totals
from reelmart.synthetic import generate

JOB_GROUPS = {
    "Standard reports": (
        reports.cinema_sales_rank,
        reports.director_movie_rank,
        reports.city_browser_rank,
        reports.top_movies_by_gender,
        reports.top_cinemas_by_city,
        reports.weekly_sales_moving_avg,
        reports.top_moving_avg_weeks,
        reports.city_peak_moving_avg,
        suite.run_report_suite,
        script.run_sql_script,
    ),
    "Loads": (
        full.load_warehouse,
        resumable.resume_warehouse_load,
        dimensions.build_date_dim,
        dimensions.load_customer_dim,
        dimensions.load_movie_dim,
        dimensions.load_cinema_dim,
        dimensions.load_promotion_dim,
        dimensions.load_showing_dim,
        purchases.load_transaction_fact,
    ),
    "Synthetic data": (
        generate.generate_warehouse,
        generate.populate_warehouse,
        generate.generate_customer_dim,
        generate.generate_movie_dim,
        generate.generate_transaction_fact,
    ),
    "Exchange and extracts": (
        fact_text.import_fact_text,
        fact_text.quarantine_fact_text,
        fact_text.export_fact_text,
        database.load_database,
        database.database_roundtrip,
        extracts.wide_sales_mart,
        extracts.sample_warehouse,
    ),
    "Upkeep": (
        update.update_warehouse,
        members.extend_date_dim,
        members.add_dimension_members,
        fact_text.preview_fact_corrections,
        fact_text.merge_fact_corrections,
        accounts.upsert_customer_dim,
        accounts.customer_dim_history,
        accounts.sales_with_customer_history,
        accounts.repair_reloaded_customers,
        placeholders.add_placeholder_members,
        weekly.refresh_weekly_sales,
        compaction.compact_fact_table,
    ),
    "Audits": (
        audits.table_row_counts,
        audits.foreign_key_audit,
        audits.label_variant_audit,
        audits.fact_rule_audit,
        audits.transaction_id_audit,
        audits.fact_value_profile,
    ),
    "Customers": (
        customers.customer_spend_rank,
        customers.top_customers_by_city,
        customers.customer_moving_avg_spend,
        customers.customer_cohort_retention,
        customers.customer_identity_groups,
    ),
    "Movies": (
        movies.movie_weekly_moving_avg,
        movies.weekly_box_office_chart,
        movies.genre_rank_by_age_group,
        movies.movie_run_curve,
        movies.cast_sales_rank,
        movies.cast_network_rank,
        movies.movies_bought_together,
    ),
    "Cinemas and channels": (
        cinemas.cinema_rank_by_year,
        cinemas.regional_sales_rollup,
        cinemas.showing_period_cube,
        cinemas.hall_occupancy,
        channels.state_browser_rank,
        channels.channel_payment_share,
        channels.promotion_sales_summary,
    ),
    "Weekly trends": (
        trends.weekly_sales,
        trends.cinema_calendar_moving_avg,
        trends.weekly_sales_anomalies,
        trends.smoothed_cinema_sales,
    ),
    "Estimates": (
        estimates.approx_city_audience,
        estimates.approx_rolling_audience,
        estimates.approx_ticket_price_quantiles,
        estimates.approx_frequent_keys,
    ),
    "Streams": (
        ingest.stream_fact_text_ingest,
        ingest.stream_unique_transactions,
        totals.stream_city_weekly_moving_avg,
        totals.stream_cinema_leaderboard,
        totals.stream_arrival_monitor,
        spells.stream_customer_spells,
    ),
    "Models": (
        forecast.forecast_city_weekly_sales,
        loyalty.predict_customer_return,
        loyalty.segment_customers,
        recommend.recommend_movies,
        prices.fit_ticket_price_model,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
