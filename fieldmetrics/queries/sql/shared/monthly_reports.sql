SELECT * FROM $known_reports WHERE period_type = 'MONTHLY'
