-- A tagged odd row and a tagged even row per non-null list.
SELECT list_id, 'odd' AS tag, list_filter(xs, lambda x: x % 2 <> 0) AS members FROM number_lists WHERE xs IS NOT NULL
UNION ALL
SELECT list_id, 'even' AS tag, list_filter(xs, lambda x: x % 2 = 0) AS members FROM number_lists WHERE xs IS NOT NULL
