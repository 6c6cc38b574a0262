-- Each student's results in order of time; every result and the next one make a move.
WITH results AS (
  SELECT DISTINCT score_id, student_id, recorded_at, percentile // 10 AS band
  FROM student_scores WHERE percentile BETWEEN 0 AND 99
  UNION
  SELECT DISTINCT score_id, student_id, recorded_at, 0 FROM student_scores WHERE percentile BETWEEN -9 AND -1
), moves AS (
  SELECT band AS from_band, lead(band) OVER (PARTITION BY student_id ORDER BY recorded_at, score_id) AS to_band
  FROM results
), bands AS (SELECT unnest(range(10)) AS band), counted AS (
  SELECT f.band AS from_band, t.band AS to_band, count(m.from_band) AS moves
  FROM bands f CROSS JOIN bands t LEFT JOIN moves m ON m.from_band = f.band AND m.to_band = t.band
  GROUP BY ALL
)
SELECT *, moves / nullif(sum(moves) OVER (PARTITION BY from_band), 0) AS share FROM counted
