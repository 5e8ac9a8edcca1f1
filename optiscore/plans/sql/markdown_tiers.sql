-- markdown_tiers
SELECT dept_code, md_perf AS perf, m1, m2 FROM dept_tiers
