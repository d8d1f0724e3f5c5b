WITH unlisted AS (
    SELECT icao AS code, mentions,
        translate(trim(icao, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS cleaned
    FROM used_codes ANTI JOIN airports USING (icao)
),
listed AS (
    SELECT icao, coalesce(mentions, 0) AS own_mentions
    FROM airports LEFT JOIN used_codes USING (icao)
)
SELECT code, mentions, count(icao) AS candidates,
    first(icao ORDER BY levenshtein(cleaned, icao), own_mentions DESC, icao) AS suggestion,
    min(levenshtein(cleaned, icao))::INTEGER AS edits
FROM unlisted LEFT JOIN listed ON levenshtein(cleaned, icao) <= 1
GROUP BY code, mentions
