-- Title listings with null for missing markers and NaN.
SELECT line_no, export_date, anime_id, rank, popularity, members,
       start_date AS raw_start_date,
       if(isnan(score), NULL, score) AS score,
       if(title IN $markers, NULL, title) AS title,
       if(synopsis IN $markers, NULL, synopsis) AS synopsis,
       if(start_date IN $markers, NULL, start_date) AS start_date,
       if(end_date IN $markers, NULL, end_date) AS end_date,
       if(type IN $markers, NULL, type) AS type,
       if(episodes IN $markers, NULL, episodes) AS episodes,
       if(image_url IN $markers, NULL, image_url) AS image_url
FROM anime
