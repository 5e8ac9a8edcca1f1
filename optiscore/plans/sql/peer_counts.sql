-- peer_counts
SELECT dept_code, option, class_name, peer_group, exclusion_code, n_class, n_peer FROM pc_counts
