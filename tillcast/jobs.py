"""Registry of jobs that can be run by name.

Each job takes a SparkSession, a source and keyword options, and returns a DataFrame.
"""

from tillcast.datasets.balance import balanced_training_set
from tillcast.datasets.imputation import (
    approx_feature_medians,
    median_imputed_features,
    mode_imputed_attributes,
    scoring_rows_imputed,
)
from tillcast.datasets.quality import (
    feature_correlations,
    feature_drift,
    feature_profile,
)
from tillcast.datasets.splits import train_test_export
from tillcast.features.catalog import (
    scoring_sku_base,
    sellable_sku_base,
    sellable_sku_top100,
    sku_sizes,
)
from tillcast.features.categories import category_peer_counts
from tillcast.features.clicks import click_feature_matrix, trailing_click_counts
from tillcast.features.competitors import competitor_price_stats
from tillcast.features.matrix import (
    calendar_feature_matrix,
    scoring_feature_matrix,
    selected_feature_matrix,
    sku_fanout_audit,
    warehouse_feature_matrix,
)
from tillcast.features.narrow import feature_tables_export
from tillcast.features.panel import sku_day_panel
from tillcast.features.prices import (
    price_asof,
    trailing_avg_discount,
    web_price_history,
)
from tillcast.features.sales import daily_sales, trailing_sales
from tillcast.incremental.click_load import click_key_cleaning
from tillcast.incremental.history import feature_history
from tillcast.incremental.late_sales import late_sales_merge
from tillcast.incremental.price_intervals import price_interval_merge
from tillcast.models.baselines import (
    naive_segment_mae,
    naive_sku_mae,
    smoothed_demand_forecast,
)
from tillcast.models.calibration import demand_calibration
from tillcast.models.cold_start import cold_start_neighbours
from tillcast.models.cross_elasticity import substitute_cross_elasticity
from tillcast.models.daily import (
    median_demand_regression,
    per_type_demand_models,
    sale_probability_model,
)
from tillcast.models.elasticity import sku_price_elasticity, type_price_elasticity
from tillcast.models.training import (
    absolute_error_forest,
    demand_model_train,
    saved_model_scoring,
    selected_feature_training,
    sku_error_table,
)
from tillcast.models.validation import (
    demand_model_backtest,
    demand_model_tuning,
    feature_importance,
)
from tillcast.plans.nightly import nightly_repricing_run, warehouse_result_publish
from tillcast.pricing.audit import price_curve_audit, price_recommendation_backtest
from tillcast.pricing.elastic import elastic_optimal_price, stock_limited_prices
from tillcast.pricing.formula import (
    competitor_capped_price,
    formula_optimal_price,
    formula_price_sweep,
)
from tillcast.pricing.joint import joint_category_pricing
from tillcast.pricing.optimal import (
    absolute_error_price_table,
    optimal_price_table,
    price_sweep,
)
from tillcast.pricing.volume import volume_constrained_prices
from tillcast.reports.categories import (
    category_peer_prices,
    category_top_sellers,
    peer_groups,
)
from tillcast.reports.competition import (
    approx_competitor_quantiles,
    competitor_price_index,
    competitor_price_outliers,
    competitor_undercut_spells,
)
from tillcast.reports.demand_patterns import (
    demand_intermittency,
    sku_abc_classes,
    type_hierarchy_sales,
    weekday_demand_index,
)
from tillcast.reports.interest import (
    approx_category_reach,
    approx_top_viewed_skus,
    missed_demand,
    view_cart_sale_funnel,
)
from tillcast.reports.margins import margin_rollup, sales_at_price
from tillcast.reports.price_response import discount_band_demand, price_change_response
from tillcast.reports.stock import stockout_risk
from tillcast.reports.substitutes import co_viewed_substitutes
from tillcast.sources.dated import dated_source_extract
from tillcast.sources.validation import source_validation
from tillcast.streaming.cart_to_sale import stream_cart_to_sale
from tillcast.streaming.clicks import stream_click_counts
from tillcast.streaming.prices import (
    stream_competitor_stats,
    stream_current_price,
    stream_undercut_alerts,
)
from tillcast.streaming.sales import stream_daily_sales, stream_trailing_sales
from tillcast.streaming.scoring import stream_demand_scoring

_ALL_JOBS = (
    source_validation,
    dated_source_extract,
    sellable_sku_base,
    sellable_sku_top100,
    scoring_sku_base,
    sku_sizes,
    category_peer_counts,
    click_feature_matrix,
    trailing_click_counts,
    competitor_price_stats,
    selected_feature_matrix,
    warehouse_feature_matrix,
    scoring_feature_matrix,
    calendar_feature_matrix,
    sku_fanout_audit,
    feature_tables_export,
    sku_day_panel,
    web_price_history,
    price_asof,
    trailing_avg_discount,
    daily_sales,
    trailing_sales,
    balanced_training_set,
    median_imputed_features,
    mode_imputed_attributes,
    scoring_rows_imputed,
    approx_feature_medians,
    feature_profile,
    feature_correlations,
    feature_drift,
    train_test_export,
    naive_segment_mae,
    naive_sku_mae,
    smoothed_demand_forecast,
    cold_start_neighbours,
    median_demand_regression,
    sale_probability_model,
    per_type_demand_models,
    sku_price_elasticity,
    type_price_elasticity,
    demand_model_train,
    sku_error_table,
    absolute_error_forest,
    saved_model_scoring,
    demand_model_backtest,
    demand_model_tuning,
    feature_importance,
    selected_feature_training,
    demand_calibration,
    substitute_cross_elasticity,
    formula_price_sweep,
    formula_optimal_price,
    competitor_capped_price,
    joint_category_pricing,
    price_sweep,
    optimal_price_table,
    absolute_error_price_table,
    volume_constrained_prices,
    elastic_optimal_price,
    stock_limited_prices,
    price_curve_audit,
    price_recommendation_backtest,
    nightly_repricing_run,
    warehouse_result_publish,
    category_peer_prices,
    category_top_sellers,
    peer_groups,
    competitor_price_index,
    competitor_undercut_spells,
    competitor_price_outliers,
    approx_competitor_quantiles,
    sku_abc_classes,
    demand_intermittency,
    weekday_demand_index,
    type_hierarchy_sales,
    view_cart_sale_funnel,
    missed_demand,
    approx_category_reach,
    approx_top_viewed_skus,
    sales_at_price,
    margin_rollup,
    price_change_response,
    discount_band_demand,
    co_viewed_substitutes,
    stockout_risk,
    click_key_cleaning,
    feature_history,
    late_sales_merge,
    price_interval_merge,
    stream_cart_to_sale,
    stream_click_counts,
    stream_current_price,
    stream_competitor_stats,
    stream_undercut_alerts,
    stream_daily_sales,
    stream_trailing_sales,
    stream_demand_scoring,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
