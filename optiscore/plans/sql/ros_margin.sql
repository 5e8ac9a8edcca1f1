-- ros_margin
SELECT dept_code, plu, colour, ros_margin_value FROM metrics
