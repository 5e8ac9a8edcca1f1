-- supplier_lookup
SELECT DISTINCT sku_name, plu, style_type, supplier_name FROM product_skus
