-- rescore_clothing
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
              AND e.group_key = r.class_name AND e.metric = 'ROS_V' AND e.tier = 2), r.cut2) AS v2
  FROM ros_cuts r
),
peer_eff AS (
  SELECT s.dept_code, s.peer_group,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = s.dept_code AND e.edit_level = 'peer'
              AND e.group_key = s.peer_group AND e.metric = 'ST' AND e.tier = 1), s.st_cut1) AS s1,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = s.dept_code AND e.edit_level = 'peer'
              AND e.group_key = s.peer_group AND e.metric = 'ST' AND e.tier = 2), s.st_cut2) AS s2,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = s.dept_code AND e.edit_level = 'peer'
              AND e.group_key = s.peer_group AND e.metric = 'MD' AND e.tier = 1), d.md_cut1) AS d1,
    coalesce((SELECT manual FROM latest_edit e WHERE e.dept_code = s.dept_code AND e.edit_level = 'peer'
              AND e.group_key = s.peer_group AND e.metric = 'MD' AND e.tier = 2), d.md_cut2) AS d2
  FROM st_cuts s LEFT JOIN md_cuts d ON d.dept_code = s.dept_code AND d.peer_group = s.peer_group
),
rescored AS (
  SELECT l.dept_code, l.option,
    CASE WHEN l.ros_value_final >= c.v1 THEN 1.0 WHEN l.ros_value_final >= c.v2 THEN 0.5
         ELSE 0.0 END AS ros_score,
    CASE WHEN l.md_ratio >= p.d1 THEN 1.0 WHEN l.md_ratio >= p.d2 THEN 0.5 ELSE 0.0 END AS md_score,
    CASE WHEN l.avg_sell_through >= p.s1 THEN 1.0 WHEN l.avg_sell_through >= p.s2 THEN 0.5
         ELSE 0.0 END AS sell_through_score
  FROM labelled l
  LEFT JOIN class_eff c ON c.dept_code = l.dept_code AND c.class_name = l.class_name
  LEFT JOIN peer_eff p ON p.dept_code = l.dept_code
   AND p.peer_group = CASE WHEN l.merch_type = 'Y' THEN 'Y' ELSE 'NonY' END
  WHERE NOT l.hardline
),
rescored_totals AS (
  SELECT *, ros_score + md_score + sell_through_score AS total_score FROM rescored
)
SELECT dept_code, option, ros_score, md_score, sell_through_score, total_score,
       CASE WHEN total_score > 2 THEN '01_HIT' WHEN total_score > 1 THEN '02_MID'
            ELSE '03_KIT' END AS label
FROM rescored_totals
