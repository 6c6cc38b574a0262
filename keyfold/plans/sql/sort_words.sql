-- Non-null words of every non-null list, ascending by bytes.
SELECT list_id, list_sort(list_filter(words, lambda x: x IS NOT NULL)) AS sorted
FROM word_lists WHERE words IS NOT NULL
