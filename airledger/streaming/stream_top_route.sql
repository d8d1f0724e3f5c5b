SELECT * EXCLUDE (route_rank) FROM company_routes WHERE route_rank = 1
