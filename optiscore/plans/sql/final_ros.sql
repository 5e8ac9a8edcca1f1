-- final_ros
SELECT dept_code, plu, colour, ros_final, ros_value_final FROM metrics
