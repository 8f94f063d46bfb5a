-- Title listings in the stored types, and whether each meets the table's constraints.
SELECT anime_id, title,
       try_cast(t.score::VARCHAR AS DECIMAL(4, 2)) AS score,
       rank AS mal_rank, popularity, members, synopsis,
       if(t.start_date SIMILAR TO '$date' AND t.start_date >= '0001', try_cast(t.start_date AS DATE),
           NULL) AS start_date,
       if(t.end_date SIMILAR TO '$date' AND t.end_date >= '0001', try_cast(t.end_date AS DATE), NULL) AS end_date,
       type,
       if(t.episodes SIMILAR TO ' *$number *',
          coalesce(try_cast(trunc(try_cast(t.episodes AS DOUBLE)) AS INTEGER), 0), 0) AS episodes,
       image_url, line_no, export_date, raw_start_date,
       anime_id IS NOT NULL AND coalesce(length(title) <= 255, false)
           AND coalesce(length(type), 0) <= 50 AND coalesce(length(image_url), 0) <= 500
           AND coalesce(abs(t.score), 0) < 99.995 AS accepted
FROM title_values t
