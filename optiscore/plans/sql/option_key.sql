-- option_key
SELECT DISTINCT plu, colour,
  CASE WHEN colour IS NULL THEN CAST(plu AS VARCHAR) ELSE CAST(plu AS VARCHAR) || ' ' || colour END AS option
FROM product_skus
