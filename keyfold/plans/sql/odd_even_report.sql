-- 'Original List', 'Odd List' and 'Even List' lines per non-null list.
WITH l AS (SELECT list_id, list_filter(xs, lambda x: x IS NOT NULL) AS m FROM number_lists WHERE xs IS NOT NULL)
SELECT list_id, 'Original List' AS kind,
       'Original List [' || array_to_string(list_transform(m, lambda x: CAST(x AS VARCHAR)), ' ') || ']' AS line
FROM l
UNION ALL
SELECT list_id, 'Odd List' AS kind,
       'Odd List [' || array_to_string(list_transform(list_filter(m, lambda x: x % 2 <> 0), lambda x: CAST(x AS VARCHAR)), ' ') || ']' AS line
FROM l
UNION ALL
SELECT list_id, 'Even List' AS kind,
       'Even List [' || array_to_string(list_transform(list_filter(m, lambda x: x % 2 = 0), lambda x: CAST(x AS VARCHAR)), ' ') || ']' AS line
FROM l
