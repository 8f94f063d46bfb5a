WITH cells AS (
    UNPIVOT (FROM make_dataset) ON score, genre_count, producer_count, studio_count, voice_actor_count, year
), learnt AS (
    SELECT name, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS deviation
    FROM cells WHERE split = 'train' GROUP BY name
)
SELECT anime_id, split,
       max(z) FILTER (name = 'score') AS score_z,
       max(z) FILTER (name = 'genre_count') AS genre_count_z,
       max(z) FILTER (name = 'producer_count') AS producer_count_z,
       max(z) FILTER (name = 'studio_count') AS studio_count_z,
       max(z) FILTER (name = 'voice_actor_count') AS voice_actor_count_z,
       max(z) FILTER (name = 'year') AS year_z
FROM (SELECT *, (value - mean) / deviation AS z FROM cells LEFT JOIN learnt USING (name))
GROUP BY ALL
