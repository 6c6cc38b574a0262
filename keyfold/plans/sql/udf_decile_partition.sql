-- A user index function returning the band routes like partition_decile.
SELECT DISTINCT score_id, student_id, percentile, CAST(percentile // 10 AS INTEGER) AS part
FROM student_scores WHERE percentile // 10 BETWEEN 0 AND 9
