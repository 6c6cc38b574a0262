-- 'Original List' and 'Transform List' lines per non-null list.
WITH l AS (SELECT list_id, list_filter(xs, lambda x: x IS NOT NULL) AS m FROM number_lists WHERE xs IS NOT NULL)
SELECT list_id, 'Original List' AS kind,
       'Original List [' || array_to_string(list_transform(m, lambda x: CAST(x AS VARCHAR)), ' ') || ']' AS line
FROM l
UNION ALL
SELECT list_id, 'Transform List' AS kind,
       'Transform List [' || array_to_string(list_transform(m, lambda x: CAST(CASE WHEN x % 2 = 0 THEN x * 10 ELSE x END AS VARCHAR)), ' ') || ']' AS line
FROM l
