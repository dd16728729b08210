"""Named jobs: each is a function of (spark, base folder of the feeds)
returning a DataFrame. ``JOBS`` maps job names to those functions for the
command line (``python -m kestrel``) and the tests."""

from __future__ import annotations

from . import changes, continuous, logins, orders, shop, temperature, text, water

JOBS = {
    "hot_items_top3": shop.hot_items_top3,
    "hot_items_top3_revisions": shop.hot_items_top3_revisions,
    "hot_items_late_rows": shop.hot_items_late_rows,
    "page_views_running": shop.page_views_running,
    "page_views_hourly": shop.page_views_hourly,
    "unique_visitors": shop.unique_visitors,
    "unique_visitors_hourly": shop.unique_visitors_hourly,
    "unique_visitors_hourly_approx": shop.unique_visitors_hourly_approx,
    "channel_behavior_counts": shop.channel_behavior_counts,
    "ad_clicks_by_province": shop.ad_clicks_by_province,
    "ad_clicks_province_hourly": shop.ad_clicks_province_hourly,
    "partition_skew_profile": shop.partition_skew_profile,
    "water_tumble_sum": water.water_tumble_sum,
    "water_slide_count": water.water_slide_count,
    "water_sampled_window": water.water_sampled_window,
    "water_tumble_processing": water.water_tumble_processing,
    "water_slide_processing": water.water_slide_processing,
    "water_window_all": water.water_window_all,
    "water_window_reduce": water.water_window_reduce,
    "water_window_apply": water.water_window_apply,
    "water_window_min_by": water.water_window_min_by,
    "water_tumble_sql_minute": water.water_tumble_sql_minute,
    "water_session_sum": water.water_session_sum,
    "water_session_processing": water.water_session_processing,
    "water_count_tumble": water.water_count_tumble,
    "water_count_slide": water.water_count_slide,
    "water_triggered_window": water.water_triggered_window,
    "water_over_rows_unbounded": water.water_over_rows_unbounded,
    "water_over_range_unbounded": water.water_over_range_unbounded,
    "water_over_rows_bounded": water.water_over_rows_bounded,
    "water_over_range_bounded": water.water_over_range_bounded,
    "water_over_arrival": water.water_over_arrival,
    "water_running_sum": water.water_running_sum,
    "water_count_changelog": water.water_count_changelog,
    "water_counts_by_sensor": water.water_counts_by_sensor,
    "water_lowest3_per_sensor": water.water_lowest3_per_sensor,
    "water_top3_values_per_sensor": water.water_top3_values_per_sensor,
    "sensor_cumulative_leaderboard": water.sensor_cumulative_leaderboard,
    "sensor_peak_window_counts": water.sensor_peak_window_counts,
    "water_window_top_values": water.water_window_top_values,
    "water_first_per_value": water.water_first_per_value,
    "water_drop_redeliveries": water.water_drop_redeliveries,
    "water_dedup_daily": water.water_dedup_daily,
    "water_watermark_audit": water.water_watermark_audit,
    "water_allowed_lateness": water.water_allowed_lateness,
    "water_late_rows": water.water_late_rows,
    "water_repair_late_windows": water.water_repair_late_windows,
    "water_event_timers": water.water_event_timers,
    "water_processing_timers": water.water_processing_timers,
    "water_rise_alerts": water.water_rise_alerts,
    "water_level_fan_out": water.water_level_fan_out,
    "sensor_lines_ingest": temperature.sensor_lines_ingest,
    "sensor_lines_quarantine": temperature.sensor_lines_quarantine,
    "temperature_running_count": temperature.temperature_running_count,
    "temperature_running_avg": temperature.temperature_running_avg,
    "temperature_running_max": temperature.temperature_running_max,
    "temperature_running_max_by": temperature.temperature_running_max_by,
    "temperature_running_min_by": temperature.temperature_running_min_by,
    "temperature_running_reduce": temperature.temperature_running_reduce,
    "temperature_running_top3": temperature.temperature_running_top3,
    "temperature_jump_alerts": temperature.temperature_jump_alerts,
    "temperature_control_labels": temperature.temperature_control_labels,
    "temperature_avg_udaf": temperature.temperature_avg_udaf,
    "temperature_top2_per_sensor": temperature.temperature_top2_per_sensor,
    "sensor_id_hash": temperature.sensor_id_hash,
    "sensor_id_tokens": temperature.sensor_id_tokens,
    "temperature_rich_map": temperature.temperature_rich_map,
    "keyed_process_state": temperature.keyed_process_state,
    "temperature_scalar_columns": temperature.temperature_scalar_columns,
    "temperature_split_outputs": temperature.temperature_split_outputs,
    "temperature_streams_union": temperature.temperature_streams_union,
    "temperature_water_co_map": temperature.temperature_water_co_map,
    "login_fail_pairs": logins.login_fail_pairs,
    "login_fail_timeouts": logins.login_fail_timeouts,
    "login_fail_pairs_relaxed": logins.login_fail_pairs_relaxed,
    "login_fail_fail_success": logins.login_fail_fail_success,
    "login_fail_pairs_any_user": logins.login_fail_pairs_any_user,
    "login_fail_counts_by_ip": logins.login_fail_counts_by_ip,
    "login_fail_bursts": logins.login_fail_bursts,
    "pay_receipt_inner_join": orders.pay_receipt_inner_join,
    "pay_receipt_left_join": orders.pay_receipt_left_join,
    "pay_receipt_full_join": orders.pay_receipt_full_join,
    "pay_receipt_join_ttl": orders.pay_receipt_join_ttl,
    "order_receipt_interval_join": orders.order_receipt_interval_join,
    "order_receipt_reconcile": orders.order_receipt_reconcile,
    "order_receipt_reconcile_timeout": orders.order_receipt_reconcile_timeout,
    "order_receipt_unmatched": orders.order_receipt_unmatched,
    "order_pay_timeouts": orders.order_pay_timeouts,
    "line_tokens": text.line_tokens,
    "word_count": text.word_count,
    "distinct_words_first_seen": text.distinct_words_first_seen,
    "keyword_lines": text.keyword_lines,
    "cdc_changelog": changes.cdc_changelog,
    "cdc_materialize_customers": changes.cdc_materialize_customers,
    "customer_history": changes.customer_history,
    "ad_purchase_attribution": shop.ad_purchase_attribution,
    "item_conversion_funnel": shop.item_conversion_funnel,
    "water_stream_tumble_sum": continuous.water_stream_tumble_sum,
    "sensor_topic_minute_sums": continuous.sensor_topic_minute_sums,
    "temperature_windows_repaired": continuous.temperature_windows_repaired,
    "water_stream_rise_alerts": continuous.water_stream_rise_alerts,
    "login_stream_alerts": continuous.login_stream_alerts,
    "shopper_sessions_stream": continuous.shopper_sessions_stream,
    "order_receipt_stream_audit": continuous.order_receipt_stream_audit,
    "hot_items_stream_top3": continuous.hot_items_stream_top3,
    "temperature_stream_labels": continuous.temperature_stream_labels,
    "pay_receipt_change_feed": continuous.pay_receipt_change_feed,
    "water_stream_rolling_sums": continuous.water_stream_rolling_sums,
}
