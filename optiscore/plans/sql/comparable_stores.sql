-- comparable_stores
SELECT store_number FROM comparable
