-- attach_availability
SELECT k.dept_code, k.plu, k.colour, k.store_number, k.pcal_week_key,
       coalesce(a.available, 0) AS available
FROM keyed k LEFT JOIN avail_long a ON a.plu = k.plu AND a.colour IS NOT DISTINCT FROM k.colour
                                   AND a.store_company = k.store_company
