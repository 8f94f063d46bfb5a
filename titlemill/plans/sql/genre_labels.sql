-- The raw genre rows that have a label, cleaned.
SELECT anime_id, export_date,
       left(if(len(words) = 2 AND lower(words[1]) = lower(words[2]), words[1], label), 100) AS genre_name,
       lower(strip_accents(genre_name)) AS genre_key
FROM (
    SELECT *, regexp_replace(genre, '^[$space]+|[$space]+\z', '', 'g') AS label,
           regexp_split_to_array(label, '[$space]+') AS words
    FROM anime_genres
    WHERE genre NOT IN $markers
)
WHERE label <> ''
