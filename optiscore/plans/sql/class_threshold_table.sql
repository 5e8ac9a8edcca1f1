-- class_threshold_table
SELECT dept_code, class_name, cut1 AS ros_v_tier1, cut2 AS ros_v_tier2, cut3 AS ros_v_tier3,
       m_cut1 AS ros_m_tier1, m_cut2 AS ros_m_tier2, m_cut3 AS ros_m_tier3,
       NULL::DOUBLE AS ros_v_tier1_man, NULL::DOUBLE AS ros_v_tier2_man, NULL::DOUBLE AS ros_v_tier3_man,
       NULL::DOUBLE AS ros_m_tier1_man, NULL::DOUBLE AS ros_m_tier2_man, NULL::DOUBLE AS ros_m_tier3_man
FROM ros_cuts
