-- Per student, the non-null percentiles of its distinct results, ascending.
WITH r AS (SELECT DISTINCT score_id, student_id, percentile FROM student_scores)
SELECT student_id,
       coalesce(list(percentile ORDER BY percentile) FILTER (WHERE percentile IS NOT NULL), []::BIGINT[]) AS percentiles
FROM r GROUP BY student_id
