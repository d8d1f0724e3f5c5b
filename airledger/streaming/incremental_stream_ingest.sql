SELECT * EXCLUDE (is_cancelled) FROM flights
