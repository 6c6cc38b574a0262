-- Distinct results with a null percentile or a band outside 0..9.
SELECT DISTINCT score_id, student_id, percentile,
       CASE WHEN percentile IS NULL THEN 'null' ELSE 'out_of_range' END AS reason
FROM student_scores
WHERE percentile IS NULL OR percentile // 10 NOT BETWEEN 0 AND 9
