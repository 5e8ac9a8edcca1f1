-- option_dedup
SELECT * FROM dedup
