-- option_metrics
SELECT dept_code, option, week_start, week_end, sales_units, sales_value, units_in_period,
       value_in_period, promo_units_in_period, promo_value_in_period, closing_stock_units, raw_ros,
       raw_ros_value, grade_ros, grade_ros_value, promo_adjusted_ros, promo_adjusted_ros_value,
       ros_final, ros_value_final, avg_sell_through, sell_through_in_period, sell_through_total,
       md, md_ratio, tv_promo, effective_weeks, exclusion_code, multi
FROM metrics
