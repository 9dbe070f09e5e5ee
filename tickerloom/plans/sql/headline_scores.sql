WITH words AS (
    SELECT w.*, CASE WHEN isfinite(valence) THEN valence ELSE 0 END AS valence,
           CASE kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END::DOUBLE AS boost,
           CASE kind WHEN 'negator' THEN -0.74 ELSE 1 END::DOUBLE AS flip,
           min(word_no) FILTER (token = 'but') OVER (PARTITION BY headline_id) AS but_no
    FROM headline_words w LEFT JOIN sentiment_lexicon USING (token) LEFT JOIN sentiment_modifiers USING (token)
), weighed AS (
    SELECT headline_id,
           (valence + sign(valence) * (
               CASE WHEN mixed_case AND NOT regexp_matches(word, '\p{Ll}') THEN 0.733 ELSE 0 END
               + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w))
           * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
           * CASE WHEN word_no < but_no THEN 0.5 WHEN word_no > but_no THEN 1.5 ELSE 1 END AS tone
    FROM words WINDOW w AS (PARTITION BY headline_id ORDER BY word_no)
), marked AS (
    SELECT headline_id, news_date, tone,
           len(regexp_extract_all(title, '!')) AS exclamations, len(regexp_extract_all(title, '\?')) AS questions
    FROM clean_headlines LEFT JOIN (SELECT headline_id, sum(tone) AS tone FROM weighed GROUP BY 1) USING (headline_id)
), stressed AS (
    SELECT *, tone + sign(tone) * (0.292 * least(exclamations, 4)
                  + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS s
    FROM marked
)
SELECT headline_id, news_date, CASE WHEN abs(tone) >= 1e-9 THEN round(s / sqrt(s * s + 15), 4) ELSE 0 END AS score
FROM stressed
