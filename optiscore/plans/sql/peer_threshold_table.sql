-- peer_threshold_table
SELECT s.dept_code, s.peer_group, s.st_cut1 AS st_tier1, s.st_cut2 AS st_tier2,
       CASE WHEN substr(s.dept_code, 3, 1) <> '2' THEN d.md_cut1 END AS md_tier1,
       CASE WHEN substr(s.dept_code, 3, 1) <> '2' THEN d.md_cut2 END AS md_tier2,
       NULL::DOUBLE AS st_tier1_man, NULL::DOUBLE AS st_tier2_man,
       NULL::DOUBLE AS md_tier1_man, NULL::DOUBLE AS md_tier2_man
FROM st_cuts s LEFT JOIN md_cuts d ON d.dept_code = s.dept_code AND d.peer_group = s.peer_group
