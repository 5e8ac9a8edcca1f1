-- availability_wide
SELECT * FROM avail_wide
