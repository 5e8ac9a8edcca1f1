-- promo_split_ros
SELECT dept_code, plu, colour, promo_ros, nonpromo_ros FROM metrics
