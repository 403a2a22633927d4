SELECT * FROM bank_days
