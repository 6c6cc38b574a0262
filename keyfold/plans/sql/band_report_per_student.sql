-- Per student the band of each routable result, by score id, and the number of other results.
WITH results AS (SELECT DISTINCT score_id, student_id, percentile FROM student_scores)
SELECT student_id,
       coalesce(list({'score_id': score_id, 'band': (abs(percentile) // 10) * sign(percentile)} ORDER BY score_id)
                FILTER (percentile BETWEEN -9 AND 99), []) AS results,
       count(*) FILTER (percentile IS NULL OR percentile NOT BETWEEN -9 AND 99) AS quarantined
FROM results GROUP BY student_id
