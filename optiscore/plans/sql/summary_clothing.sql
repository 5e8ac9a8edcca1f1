-- summary_clothing
SELECT dept_code, class_name, subclass_code, option, sku_name, multi, merch_group,
       merch_season_type, merch_to_season, merch_type, initial_retail_price AS initial_price,
       option_grade AS grade, sales_margin AS sales_margin_pct, promo_start, promo_end, week_start,
       week_end, sales_value, sales_units, value_in_period AS sales_value_in_period,
       units_in_period AS sales_units_in_period, pct_total_sales_value, pct_total_sales_units,
       promo_value_in_period AS promo_sales_value_in_period,
       promo_units_in_period AS promo_sales_units_in_period, grade_ros AS raw_ros, nonpromo_ros,
       promo_ros, promo_adjusted_ros, ros_final, grade_ros_value AS raw_ros_value,
       promo_adjusted_ros_value, ros_value_final, ros_score, closing_stock_units,
       avg_sell_through, sell_through_score,
       md AS md_retail, md_ratio AS md_pct_sls, md_score, total_score, label, exclusion_code AS item_excl
FROM labelled WHERE NOT hardline
