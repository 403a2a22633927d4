SELECT * FROM receipt_matches
