WITH found AS (SELECT * FROM found_airports SEMI JOIN retry_codes USING (icao))
SELECT *, if(icao IN (SELECT icao FROM airports), 'updated', 'inserted') AS action FROM found
UNION ALL
SELECT *, 'kept' FROM airports ANTI JOIN found USING (icao)
