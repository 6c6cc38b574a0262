-- Ten bands with their number of distinct routed results, empty bands included.
WITH r AS (
    SELECT DISTINCT score_id, percentile // 10 AS band FROM student_scores
    WHERE percentile // 10 BETWEEN 0 AND 9
)
SELECT CAST(b.band AS INTEGER) AS band, CAST(count(r.score_id) AS BIGINT) AS results
FROM range(10) AS b(band) LEFT JOIN r ON r.band = b.band GROUP BY b.band
