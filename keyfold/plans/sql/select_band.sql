-- Distinct results of band 4 (percentiles 40..49).
SELECT DISTINCT score_id, student_id, percentile FROM student_scores WHERE percentile // 10 = 4
