SELECT *
FROM (
    SELECT icao, mentions,
        unnest(['iata', 'name', 'city', 'county', 'state', 'country_iso']) AS field_name,
        unnest([s.iata, s.name, s.city, s.county, s.state, s.country_iso]) AS stored_value,
        unnest([a.iata, a.name, a.city, a.county, a.state, a.country_iso]) AS answered_value
    FROM airports s JOIN found_airports a USING (icao) JOIN used_codes USING (icao)
)
WHERE stored_value IS DISTINCT FROM answered_value
