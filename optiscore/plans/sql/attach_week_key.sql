-- attach_week_key
SELECT * FROM keyed
