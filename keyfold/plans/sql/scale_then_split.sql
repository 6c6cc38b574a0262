-- Scale even members by ten, then split the scaled list into odd and even members.
WITH s AS (
    SELECT list_id, list_transform(xs, lambda x: CASE WHEN x % 2 = 0 THEN x * 10 ELSE x END) AS sc
    FROM number_lists WHERE xs IS NOT NULL
)
SELECT list_id, list_filter(sc, lambda x: x % 2 <> 0) AS odd, list_filter(sc, lambda x: x % 2 = 0) AS even FROM s
