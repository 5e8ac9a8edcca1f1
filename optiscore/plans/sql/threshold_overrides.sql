-- threshold_overrides
SELECT c.dept_code, c.edit_level, c.group_key, c.metric, c.tier, c.computed,
       e.manual_value AS manual,
       CASE WHEN e.manual_value >= 0 THEN e.manual_value ELSE c.computed END AS effective
FROM (
  SELECT dept_code, 'class' AS edit_level, class_name AS group_key, 'ROS_V' AS metric, 1 AS tier,
         cut1::DOUBLE AS computed FROM ros_cuts
  UNION ALL SELECT dept_code, 'class', class_name, 'ROS_V', 2, cut2::DOUBLE FROM ros_cuts
  UNION ALL SELECT dept_code, 'class', class_name, 'ROS_V', 3, cut3::DOUBLE FROM ros_cuts
            WHERE substr(dept_code, 3, 1) = '2'
  UNION ALL SELECT dept_code, 'class', class_name, 'ROS_M', 1, m_cut1::DOUBLE FROM ros_cuts
            WHERE substr(dept_code, 3, 1) = '2'
  UNION ALL SELECT dept_code, 'class', class_name, 'ROS_M', 2, m_cut2::DOUBLE FROM ros_cuts
            WHERE substr(dept_code, 3, 1) = '2'
  UNION ALL SELECT dept_code, 'class', class_name, 'ROS_M', 3, m_cut3::DOUBLE FROM ros_cuts
            WHERE substr(dept_code, 3, 1) = '2'
  UNION ALL SELECT dept_code, 'peer', peer_group, 'ST', 1, st_cut1::DOUBLE FROM st_cuts
  UNION ALL SELECT dept_code, 'peer', peer_group, 'ST', 2, st_cut2::DOUBLE FROM st_cuts
  UNION ALL SELECT s.dept_code, 'peer', s.peer_group, 'MD', 1, d.md_cut1::DOUBLE
            FROM st_cuts s LEFT JOIN md_cuts d
              ON d.dept_code = s.dept_code AND d.peer_group = s.peer_group
            WHERE substr(s.dept_code, 3, 1) <> '2'
  UNION ALL SELECT s.dept_code, 'peer', s.peer_group, 'MD', 2, d.md_cut2::DOUBLE
            FROM st_cuts s LEFT JOIN md_cuts d
              ON d.dept_code = s.dept_code AND d.peer_group = s.peer_group
            WHERE substr(s.dept_code, 3, 1) <> '2'
) c
LEFT JOIN (
  SELECT dept_code, edit_level, group_key, metric, tier, manual_value,
         row_number() OVER (PARTITION BY dept_code, edit_level, group_key, metric, tier
                            ORDER BY edited_at DESC, edit_id DESC) AS rn
  FROM threshold_edits
) e ON e.rn = 1 AND e.dept_code = c.dept_code AND e.edit_level = c.edit_level
   AND e.group_key = c.group_key AND e.metric = c.metric AND e.tier = c.tier
