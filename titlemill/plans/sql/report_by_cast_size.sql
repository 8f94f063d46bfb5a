SELECT row_number() OVER (ORDER BY count(*) DESC, va_bucket)::INTEGER AS place,
       va_bucket, count(*) AS cnt, avg(score) AS avg_score, avg(members) AS avg_members
FROM build_features
ASOF JOIN (VALUES (0, '<5'), (5, '5-9'), (10, '10-19'), (20, '20+')) buckets(smallest, va_bucket)
    ON voice_actor_count >= smallest
WHERE score IS NOT NULL
GROUP BY va_bucket
