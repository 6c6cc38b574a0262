-- Band of every distinct result, truncating toward zero, without range checks.
SELECT DISTINCT score_id, percentile // 10 AS band FROM student_scores
