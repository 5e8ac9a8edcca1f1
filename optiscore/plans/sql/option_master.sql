-- option_master
SELECT * FROM master
