"""Which expected-result SQL file states the result of which report."""

EXPECTED_SQL = {
    "clean_venta": "curated_sales",
    "clean_compra": "curated_purchases",
    "clean_gasto": "curated_expenses",
    "clean_producto": "curated_products",
    "clean_empleado": "curated_employees",
    "clean_proveedor": "curated_suppliers",
    "clean_calendario": "curated_calendar",
    "clean_canaldeventa": "curated_channels",
    "clean_tiposdegasto": "curated_expense_types",
    "dedup_rows": "distinct_sales_lines",
    "blank_to_null": "customers_blanks_as_null",
    "decimal_comma": "branch_coordinates_with_dots",
    "cast_schema": "typed_sales_lines",
    "iqr_bounds": "price_bounds_by_product",
    "outlier_rows": "price_outlier_rows",
    "outlier_counts": "price_outlier_counts",
    "flag_outliers": "quantity_outlier_flags",
    "segment_mode": "quantity_mode_by_product",
    "replace_outliers": "price_outlier_replacement",
    "impute_mean_int": "quantity_mean_imputation",
    "impute_mean_decimal": "price_mean_imputation",
    "outlier_report_retail": "outlier_counts_by_profiled_pair",
    "preview": "sales_preview",
    "table_shape": "raw_table_shapes",
    "null_profile": "raw_missing_values",
    "sparse_rows": "sales_lines_with_two_nulls",
    "sparse_row_counts": "raw_sparse_row_counts",
    "duplicate_count": "raw_duplicates",
    "special_chars": "stray_character_runs",
    "distinct_counts": "place_spelling_counts",
    "distinct_values": "place_spellings",
    "validate_references": "fact_reference_checks",
    "quarantine_bad_rows": "quarantined_sales_lines",
    "employee_branch_match": "employee_branch_links",
    "revenue_by_branch_month": "revenue_by_branch_month",
    "product_margin": "product_margin",
    "branch_profit_month": "branch_profit_month",
    "channel_share_year": "channel_share_year",
    "employee_sales_rank": "employee_sales_rank",
    "top_products_per_type": "top_products_per_type",
    "delivery_delay_by_channel": "delivery_delay_by_channel",
    "supplier_spend_year": "supplier_spend_year",
    "expense_vs_estimate": "expense_vs_estimate",
    "customer_rfm": "customer_rfm",
    "age_band_revenue": "age_band_revenue",
    "stock_balance_by_product": "stock_balance_by_product",
    "yoy_growth_by_type": "yoy_growth_by_type",
    "running_revenue_by_branch": "running_revenue_by_branch",
    "monthly_active_customers": "monthly_active_customers",
    "sales_by_weekday": "sales_by_weekday",
    "canonicalize_values": "canonical_customer_provinces",
    "province_spelling_report": "province_spellings_by_table",
    "clean_cliente": "curated_customers",
    "clean_sucursal": "curated_branches",
    "revenue_by_province_year": "revenue_by_province_year",
    "drop_empty_columns": "customers_without_empty_columns",
    "rename_columns": "customers_with_warehouse_names",
    "trim_headers": "products_with_trimmed_headers",
    "heavy_hitter_products": "heavy_hitter_products",
    "write_curated": "expense_partition_counts",
    "partitioned_table": "products_per_type",
    "external_table": "curated_branches",
    "publish_job": "warehouse_row_counts",
    "column_names": "raw_column_names",
    "profile_job": "raw_profile_metrics",
    "schema_report": "raw_schema",
    "cleaning_losses": "cleaning_losses",
    "nearest_branch_per_customer": "nearest_branch",
    "customer_entity_resolution": "customer_groups",
    "fifo_profit_month": "fifo_profit_month",
    "product_pairs_top_products": "frequent_product_pairs",
    "sales_mart_job": "wide_sales",
    "curated_profile": "curated_profile_metrics",
}
