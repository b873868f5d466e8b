SELECT * FROM gold_daily_summary
