SELECT * FROM peak_hours
