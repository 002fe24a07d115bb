"""Job registry. Each job takes a session and the input data directory and returns a DataFrame.

Jobs that write tables use a scratch warehouse, so they are safe to experiment with.
Their underlying functions accept the target `Warehouse` as an argument.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import enrichment, records, service
from tallyhouse.layers import bronze, gold, silver
from tallyhouse.learning import anomalies, categories, recommendations, return_risk
from tallyhouse.learning import customers as customer_models
from tallyhouse.learning import demand as demand_forecast
from tallyhouse.plans import (
    backfill,
    catalog_run,
    daily_loads,
    daily_run,
    full_run,
    resumable_run,
    star_loads,
)
from tallyhouse.quality import (
    accounting,
    countries,
    date_order,
    deliveries,
    exploration,
    integrity,
    profile,
    sketches,
    statistics,
)
from tallyhouse.quality import products as product_quality
from tallyhouse.reports import (
    baskets,
    business,
    customers,
    estimates,
    finance,
    products,
    returns,
)
from tallyhouse.streaming import demand, files, monitor, transactions, visits

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Layers": [
        bronze.bronze_file_manifest,
        bronze.bronze_ingest_csv,
        bronze.bronze_ingest_workbooks,
        silver.feed_typed_lines,
        silver.silver_clean_feeds,
        silver.silver_rejected_log,
        silver.silver_transactions,
        gold.gold_fact_sales,
        gold.gold_dim_products,
        gold.gold_dim_customers,
        gold.gold_dim_dates,
    ],
    "Loads": [
        full_run.warehouse_full_run,
        resumable_run.warehouse_resume_run,
        daily_loads.daily_dump_replace,
        daily_loads.daily_silver_merge,
        star_loads.gold_star_build,
        star_loads.gold_incremental_refresh,
        daily_run.warehouse_daily_run,
        catalog_run.warehouse_catalog_run,
        backfill.warehouse_backfill_run,
    ],
    "Standard reports": [
        business.monthly_net_sales,
        business.category_revenue_returns,
        business.top_products_net_revenue,
        business.top_products_return_rate,
        business.top_countries_ticket,
        business.customer_type_behaviour,
        business.undescribed_products,
        business.distinct_product_codes,
        business.guest_gap,
        business.business_report_run,
    ],
    "Finance": [
        finance.sales_returns_split,
        finance.invoice_summary,
        finance.country_month_net,
        finance.country_month_converted,
        finance.late_arrival_restatement,
        finance.monthly_growth,
        finance.sales_cube,
        accounting.monthly_close_reconciliation,
        estimates.approx_distinct_buyers,
        estimates.approx_ticket_quantiles,
    ],
    "Products and returns": [
        products.product_day_net,
        products.product_month_net,
        products.loss_making_products,
        products.product_abc_classes,
        products.product_price_outliers,
        returns.rolling_product_returns,
        returns.category_returned_value,
        returns.return_to_sale_match,
        returns.cancelled_orders,
    ],
    "Customers and baskets": [
        customers.customer_rfm,
        customers.cohort_retention,
        customers.guest_exclusion_impact,
        baskets.basket_pairs,
        baskets.frequent_baskets,
        baskets.copurchase_rank,
    ],
    "Catalogue": [
        records.catalog_current,
        records.catalog_version_history,
        service.catalog_api_ingest,
        service.catalog_upsert,
        enrichment.catalog_enriched_lines,
        enrichment.catalog_coverage,
        enrichment.category_sales_as_of,
    ],
    "Profiles": [
        statistics.bronze_quality_report,
        statistics.numeric_correlation,
        profile.bronze_column_profile,
        profile.column_type_census,
        profile.profile_top_values,
        exploration.duplicate_rows,
        exploration.value_histograms,
        exploration.feed_row_sample,
        sketches.approx_column_profile,
        sketches.approx_frequent_products,
    ],
    "Checks": [
        accounting.silver_row_counts,
        accounting.source_overlap,
        accounting.rejects_by_reason,
        integrity.gold_integrity_checks,
        deliveries.daily_dump_gaps,
        deliveries.resent_dump_changes,
        deliveries.repeated_files,
    ],
    "Master data": [
        product_quality.canonical_descriptions,
        product_quality.inconsistent_descriptions,
        product_quality.off_pattern_codes,
        product_quality.product_identity_groups,
        product_quality.similar_descriptions,
        countries.country_spellings,
        date_order.feed_date_inference,
    ],
    "Streams": [
        files.stream_file_ingest,
        transactions.stream_silver_upsert,
        transactions.stream_product_day_net,
        monitor.stream_reject_monitor,
        demand.stream_category_demand,
        visits.stream_customer_visits,
    ],
    "Models": [
        categories.learned_product_category,
        demand_forecast.learned_demand_forecast,
        return_risk.learned_return_risk,
        customer_models.learned_customer_segments,
        customer_models.learned_repeat_purchase,
        recommendations.learned_product_recommendations,
        anomalies.learned_invoice_anomalies,
    ],
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
