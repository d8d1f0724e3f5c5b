WITH RECURSIVE
neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reached(icao, other) AS (
    SELECT icao, icao FROM airports
    UNION
    SELECT icao, dst FROM reached JOIN neighbours ON src = other
)
SELECT icao, min(other) AS component, count(*) AS component_size FROM reached GROUP BY icao
