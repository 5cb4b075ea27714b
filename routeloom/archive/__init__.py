"""Archive tables of departures, routes and stops backfilled from stored files, and their reports."""
