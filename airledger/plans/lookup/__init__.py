"""Jobs that build the airport table by querying a service for the codes used in flights.

If no ``service`` is provided, jobs use the landing table of recorded responses.
"""
