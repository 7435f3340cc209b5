-- needs: timed_reports
SELECT * FROM timed_reports WHERE country_name = 'Orvania' AND admin_division_name = 'High Tessary'
