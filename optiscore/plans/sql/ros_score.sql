-- ros_score
SELECT dept_code, option, ros_score FROM labelled
