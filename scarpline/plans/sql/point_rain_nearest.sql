-- needs: lagged_lookups
SELECT * EXCLUDE (days_back) FROM lagged_lookups WHERE days_back = 0
