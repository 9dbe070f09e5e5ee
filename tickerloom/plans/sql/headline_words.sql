-- Each headline's words in order: split on white space, with outer punctuation trimmed.
SELECT *, lower(word) AS token FROM (
    SELECT headline_id, news_date, mixed_case, unnest(words) AS word, unnest(range(len(words))) AS word_no
    FROM (
        SELECT headline_id, news_date, regexp_matches(title, '\p{Ll}') AS mixed_case,
               list_filter(
                   list_transform(regexp_split_to_array(title, '[[:space:]]+'),
                                  lambda chunk: trim(chunk, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~')),
                   lambda word: word <> '') AS words
        FROM clean_headlines
    )
)
