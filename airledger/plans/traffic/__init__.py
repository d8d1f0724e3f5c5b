"""Reports on airlines, airports, routes and schedules."""
