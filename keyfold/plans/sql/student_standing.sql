-- Students ranked by mean percentile; means compare as rounded to 12 digits.
WITH counted AS (
  SELECT DISTINCT score_id, student_id, percentile FROM student_scores WHERE percentile BETWEEN -9 AND 99
), students AS (
  SELECT student_id, sum(percentile)::DOUBLE / count(*) AS mean_percentile FROM counted GROUP BY student_id
), ranked AS (
  SELECT *, rank() OVER (ORDER BY round(mean_percentile, 12)) - 1 AS students_below, count(*) OVER () AS everyone
  FROM students
)
SELECT student_id, mean_percentile, students_below, 10 * students_below // everyone AS decile FROM ranked
