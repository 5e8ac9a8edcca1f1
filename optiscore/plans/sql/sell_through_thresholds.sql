-- sell_through_thresholds
SELECT dept_code, peer_group, st_cut1, st_cut2 FROM st_cuts
