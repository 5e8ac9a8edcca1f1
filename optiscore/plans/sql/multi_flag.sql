-- multi_flag
SELECT DISTINCT plu, colour, CASE WHEN starts_with(colour, 'Multi') THEN 1 ELSE 0 END AS multi FROM product_skus
