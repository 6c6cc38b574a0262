-- Streamed scaled lists, once all lists arrived, equal scale_evens.
SELECT list_id, xs, list_transform(xs, lambda x: CASE WHEN x % 2 = 0 THEN x * 10 ELSE x END) AS scaled
FROM number_lists
