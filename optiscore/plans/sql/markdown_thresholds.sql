-- markdown_thresholds
SELECT dept_code, peer_group, md_cut1, md_cut2 FROM md_cuts
