WITH {{feed_messages}}, {{documents}},
keyed AS (
    SELECT feed, 'user_id_only' AS key_rule, coalesce(doc ->> 'user_id', '') AS key FROM documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT feed, 'any_user_field',
        coalesce(nullif(doc ->> 'identifiant_utilisateur', ''), nullif(doc ->> 'uid', ''), doc ->> 'user_id', '')
    FROM documents WHERE doc IS NOT NULL
)
SELECT feed, key_rule, count(*) AS messages, count(DISTINCT key) AS distinct_keys,
    count(*) FILTER (key = '') AS empty_keys, max(uses) / count(*) AS top_key_share
FROM (SELECT *, count(*) OVER (PARTITION BY feed, key_rule, key) AS uses FROM keyed) GROUP BY ALL
