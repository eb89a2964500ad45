"""The library's jobs and the reference SQL statements used to validate them."""

from daybook.jobs import find_jobs

JOBS = find_jobs()

# Jobs that compute the same result as another job, mapped to the reference statement they share.
SHARED_STATEMENTS = {
    "run_batch": "daily_revenue",
    "revenue_csv_sink": "daily_revenue",
    "stream_daily_revenue": "daily_revenue",
    "publish_revenue_to_database": "daily_revenue",
    "report_json_sink": "all_figures",
}

# Jobs without a reference SQL statement. These are covered by dedicated tests.
JOBS_WITHOUT_SQL = (
    "approx_distinct_customers",
    "approx_heavy_keys",
    "approx_order_value_quantiles",
    "approx_orphan_screen",
    "batch_anomaly_scores",
    "consolidate_quarantines",
    "customer_segments",
    "estimate_rejected_prices",
    "forecast_daily_revenue",
    "linked_customer_ids",
    "predict_cancellation",
    "publish_gated_revenue",
    "recommend_products",
    "reject_review_sample",
    "repair_rejected_rows",
)

STATEMENTS = {
    name: SHARED_STATEMENTS.get(name, name)
    for name in JOBS
    if name not in JOBS_WITHOUT_SQL
}
