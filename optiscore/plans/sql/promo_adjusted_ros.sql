-- promo_adjusted_ros
SELECT dept_code, plu, colour, promo_adjusted_ros, promo_adjusted_ros_value FROM metrics
