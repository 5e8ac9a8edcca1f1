-- raw_ros
SELECT dept_code, plu, colour, raw_ros, raw_ros_value FROM metrics
