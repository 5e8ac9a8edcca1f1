-- calendar_weeks
SELECT DISTINCT pl_year, pl_season, pl_quarter, pl_month, pl_week, pcal_week_key FROM pdays
