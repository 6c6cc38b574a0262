-- Exact total of all members after even members are multiplied by ten.
SELECT CAST(sum(CASE WHEN x % 2 = 0 THEN CAST(x AS HUGEINT) * 10 ELSE x END) AS BIGINT) AS total
FROM (SELECT unnest(xs) AS x FROM number_lists)
