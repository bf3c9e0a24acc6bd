WITH split AS (
    SELECT content_id,
           regexp_split_to_array(regexp_replace(lower(description), '[^a-z[:space:]\p{Z}\x{85}]', '', 'g'), '[^a-z]+')
               AS words,
           (SELECT coalesce(list(word), []) FROM lexicon WHERE is_stopword) AS stop_words
    FROM content_catalog
), kept AS (
    SELECT content_id, [word FOR word IN words IF word <> '' AND NOT list_contains(stop_words, word)] AS words
    FROM split
)
SELECT content_id, if(len(words) = 0, '', array_to_string(words, ' ')) AS cleaned, coalesce(len(words), 0) AS n_words
FROM kept
