-- One row per distinct result.
SELECT DISTINCT score_id, student_id, percentile, recorded_at FROM student_scores
