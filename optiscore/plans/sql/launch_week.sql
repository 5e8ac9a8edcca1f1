-- launch_week
SELECT dept_code, plu, colour, launch_week FROM launch
