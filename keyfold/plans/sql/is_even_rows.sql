-- Exact evenness flag per row.
SELECT row_id, v, v % 2 = 0 AS is_even FROM number_rows
