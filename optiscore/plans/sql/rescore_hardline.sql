-- rescore_hardline
, latest_edit AS (
  SELECT dept_code, edit_level, group_key, metric, tier,
         CASE WHEN manual_value >= 0 THEN manual_value END AS manual
  FROM (SELECT *, row_number() OVER (PARTITION BY dept_code, edit_level, group_key, metric, tier
                                     ORDER BY edited_at DESC, edit_id DESC) AS rn
        FROM threshold_edits)
  WHERE rn = 1
),
class_eff AS (
  SELECT r.dept_code, r.class_name,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = r.dept_code AND e.edit_level = 'class'
              AND e.group_key = r.class_name AND e.metric = 'ROS_V' AND e.tier = 1), r.cut1) AS v1,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = r.dept_code AND e.edit_level = 'class'
              AND e.group_key = r.class_name AND e.metric = 'ROS_V' AND e.tier = 2), r.cut2) AS v2,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = r.dept_code AND e.edit_level = 'class'
              AND e.group_key = r.class_name AND e.metric = 'ROS_V' AND e.tier = 3), r.cut3) AS v3,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = r.dept_code AND e.edit_level = 'class'
              AND e.group_key = r.class_name AND e.metric = 'ROS_M' AND e.tier = 1), r.m_cut1) AS m1,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = r.dept_code AND e.edit_level = 'class'
              AND e.group_key = r.class_name AND e.metric = 'ROS_M' AND e.tier = 2), r.m_cut2) AS m2,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = r.dept_code AND e.edit_level = 'class'
              AND e.group_key = r.class_name AND e.metric = 'ROS_M' AND e.tier = 3), r.m_cut3) AS m3
  FROM ros_cuts r
),
peer_eff AS (
  SELECT s.dept_code, s.peer_group,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = s.dept_code AND e.edit_level = 'peer'
              AND e.group_key = s.peer_group AND e.metric = 'ST' AND e.tier = 1), s.st_cut1) AS s1,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = s.dept_code AND e.edit_level = 'peer'
              AND e.group_key = s.peer_group AND e.metric = 'ST' AND e.tier = 2), s.st_cut2) AS s2
  FROM st_cuts s
),
rescored AS (
  SELECT l.dept_code, l.option, l.merch_type,
    CASE WHEN l.ros_value_final >= c.v1 THEN 1.5 WHEN l.ros_value_final >= c.v2 THEN 1.0
         WHEN l.ros_value_final >= c.v3 THEN 0.5 ELSE 0.0 END AS ros_score,
    CASE WHEN l.ros_margin_value >= c.m1 THEN 1.5 WHEN l.ros_margin_value >= c.m2 THEN 1.0
         WHEN l.ros_margin_value >= c.m3 THEN 0.5 ELSE 0.0 END AS ros_margin_score,
    CASE WHEN l.avg_sell_through >= p.s1 THEN 1.0 WHEN l.avg_sell_through >= p.s2 THEN 0.5
         ELSE 0.0 END AS sell_through_score
  FROM labelled l
  LEFT JOIN class_eff c ON c.dept_code = l.dept_code AND c.class_name = l.class_name
  LEFT JOIN peer_eff p ON p.dept_code = l.dept_code
   AND p.peer_group = CASE WHEN l.merch_type = 'Y' THEN 'Y' ELSE 'NonY' END
  WHERE l.hardline
),
rescored_totals AS (
  SELECT *, CASE WHEN merch_type = 'Y' THEN ros_score + ros_margin_score
                 ELSE ros_score + ros_margin_score + sell_through_score END AS total_score
  FROM rescored
)
SELECT dept_code, option, ros_score, ros_margin_score, sell_through_score, total_score,
       CASE WHEN total_score >= (CASE WHEN merch_type = 'Y' THEN 2.5 ELSE 3.0 END) THEN '01_HIT'
            WHEN total_score >= 1.5 THEN '02_MID' ELSE '03_KIT' END AS label
FROM rescored_totals
