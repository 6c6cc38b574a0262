-- Non-null word lists printed as '[w1 w2 ...]', words as stored.
SELECT list_id, '[' || coalesce(array_to_string(list_filter(words, lambda x: x IS NOT NULL), ' '), '') || ']' AS line
FROM word_lists WHERE words IS NOT NULL
