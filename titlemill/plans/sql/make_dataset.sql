SELECT anime_id,
       if(row_number() OVER (ORDER BY left(md5('42:' || anime_id), 8), anime_id) <= ceil(count(*) OVER () / 5),
          'test', 'train') AS split,
       score::DOUBLE AS score, genre_count::DOUBLE AS genre_count, producer_count::DOUBLE AS producer_count,
       studio_count::DOUBLE AS studio_count, voice_actor_count::DOUBLE AS voice_actor_count,
       year(start_date)::DOUBLE AS year,
       if(type IN (min(type) OVER (), 'TV Special'), NULL, 'type_' || type) AS type_feature,
       ln(1 + members::DOUBLE) AS log_members
FROM build_features
WHERE score IS NOT NULL AND start_date IS NOT NULL AND type IS NOT NULL AND members >= 0
