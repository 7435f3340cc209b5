SELECT * FROM slide_reports UNION ALL BY NAME SELECT * FROM added_reports
