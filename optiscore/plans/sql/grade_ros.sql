-- grade_ros
SELECT dept_code, plu, colour, grade_ros, grade_ros_value FROM metrics
