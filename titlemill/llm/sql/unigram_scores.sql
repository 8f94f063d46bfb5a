-- Each document's log10 probability by the smoothed token frequencies of the training fold. A blank is the end token.
WITH folded AS (
    SELECT
        doc_id,
        held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^ \t-\r]+'), ' ')) AS token FROM folded
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    train_tokens,
    sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
