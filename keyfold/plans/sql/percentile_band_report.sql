-- Band lines 'band {percentile} band' for every distinct routable result.
SELECT DISTINCT score_id, percentile // 10 AS band,
       CAST(percentile // 10 AS VARCHAR) || ' {' || CAST(percentile AS VARCHAR) || '} '
       || CAST(percentile // 10 AS VARCHAR) AS line
FROM student_scores WHERE percentile // 10 BETWEEN 0 AND 9
