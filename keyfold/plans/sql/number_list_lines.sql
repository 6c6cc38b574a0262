-- Non-null integer lists printed as '[m1 m2 ...]'.
SELECT list_id, '[' || array_to_string(list_transform(list_filter(xs, lambda x: x IS NOT NULL), lambda x: CAST(x AS VARCHAR)), ' ') || ']' AS line
FROM number_lists WHERE xs IS NOT NULL
