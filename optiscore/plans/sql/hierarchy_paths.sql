-- hierarchy_paths
SELECT DISTINCT prh_company, prh_division, prh_group, prh_department, prh_class, prh_subclass
FROM product_hierarchy WHERE prh_subclass IS NOT NULL AND prh_subclass <> ''
