-- Only the even members, each times ten.
SELECT list_id, list_transform(list_filter(xs, lambda x: x % 2 = 0), lambda x: x * 10) AS evens
FROM number_lists
