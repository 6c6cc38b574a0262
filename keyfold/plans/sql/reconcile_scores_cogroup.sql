-- Per score id, recorded and expected percentiles, every row counted, ascending.
WITH ids AS (
    SELECT score_id FROM student_scores UNION SELECT score_id FROM score_expectations
), r AS (
    SELECT score_id, list(percentile ORDER BY percentile) FILTER (WHERE percentile IS NOT NULL) AS l
    FROM student_scores GROUP BY score_id
), x AS (
    SELECT score_id, list(percentile ORDER BY percentile) FILTER (WHERE percentile IS NOT NULL) AS l
    FROM score_expectations GROUP BY score_id
)
SELECT i.score_id, coalesce(r.l, []::BIGINT[]) AS recorded, coalesce(x.l, []::BIGINT[]) AS expected
FROM ids i LEFT JOIN r ON r.score_id = i.score_id LEFT JOIN x ON x.score_id = i.score_id
