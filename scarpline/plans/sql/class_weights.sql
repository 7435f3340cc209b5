-- needs: training_matrix
SELECT label, count(*) AS plots, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training_matrix
GROUP BY label
