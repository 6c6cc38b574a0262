-- Every non-null word list as quoted words joined by ', ' in brackets.
SELECT list_id,
       '[' || coalesce(array_to_string(list_transform(list_filter(words, lambda x: x IS NOT NULL), lambda x: '''' || x || ''''), ', '), '') || ']' AS quoted
FROM word_lists WHERE words IS NOT NULL
