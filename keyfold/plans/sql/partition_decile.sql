-- Distinct routable results with their band as the output index.
SELECT DISTINCT score_id, student_id, percentile, CAST(percentile // 10 AS INTEGER) AS part
FROM student_scores WHERE percentile // 10 BETWEEN 0 AND 9
