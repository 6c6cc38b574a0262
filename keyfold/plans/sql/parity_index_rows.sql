-- Signed remainder on division by two.
SELECT row_id, v % 2 AS idx FROM number_rows
