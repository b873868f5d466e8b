SELECT * FROM weekly_trends
