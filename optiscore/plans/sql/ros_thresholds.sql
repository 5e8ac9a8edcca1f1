-- ros_thresholds
SELECT dept_code, class_name, cut1, cut2, cut3 FROM ros_cuts
