-- needs: point_features
SELECT * EXCLUDE (complete) FROM point_features WHERE complete
