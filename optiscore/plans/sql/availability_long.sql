-- availability_long
SELECT plu, colour, store_company, available FROM avail_long
