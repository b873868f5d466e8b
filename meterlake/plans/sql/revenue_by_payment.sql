SELECT * FROM revenue_by_payment
