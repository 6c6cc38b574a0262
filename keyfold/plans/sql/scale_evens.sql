-- Even members times ten, in place; null members and null lists kept.
SELECT list_id, xs, list_transform(xs, lambda x: CASE WHEN x % 2 = 0 THEN x * 10 ELSE x END) AS scaled
FROM number_lists
