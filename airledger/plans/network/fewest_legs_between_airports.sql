WITH RECURSIVE paths(from_icao, to_icao, legs) USING KEY (from_icao, to_icao) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.from_icao, dst, paths.legs + 1
    FROM paths
    JOIN links ON src = paths.to_icao AND dst <> paths.from_icao
    ANTI JOIN recurring.paths known ON known.from_icao = paths.from_icao AND known.to_icao = dst
)
SELECT * FROM paths
