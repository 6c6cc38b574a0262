-- Multiset differences between band-4 results (each id once) and the expectation rows.
WITH a AS (
    SELECT score_id, percentile, CAST(count(*) AS BIGINT) AS n FROM (
        SELECT DISTINCT score_id, percentile FROM student_scores WHERE percentile // 10 = 4
    ) GROUP BY ALL
), e AS (
    SELECT score_id, percentile, CAST(count(*) AS BIGINT) AS n FROM score_expectations GROUP BY ALL
), j AS (
    SELECT coalesce(a.score_id, e.score_id) AS score_id,
           CASE WHEN a.score_id IS NOT NULL THEN a.percentile ELSE e.percentile END AS percentile,
           coalesce(a.n, 0) - coalesce(e.n, 0) AS d
    FROM a FULL JOIN e
      ON a.score_id = e.score_id AND a.percentile IS NOT DISTINCT FROM e.percentile
)
SELECT CASE WHEN d < 0 THEN 'missing' ELSE 'unexpected' END AS status, score_id, percentile,
       CAST(abs(d) AS BIGINT) AS copies
FROM j WHERE d <> 0
