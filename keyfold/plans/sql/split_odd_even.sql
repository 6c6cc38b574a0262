-- Odd and even members of every list, in order.
SELECT list_id, list_filter(xs, lambda x: x % 2 <> 0) AS odd, list_filter(xs, lambda x: x % 2 = 0) AS even
FROM number_lists
