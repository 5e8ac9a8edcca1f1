-- class_tiers_hardline
SELECT dept_code, class_name, perf, tier1, tier2, tier3 FROM class_tiers WHERE substr(dept_code, 3, 1) = '2'
