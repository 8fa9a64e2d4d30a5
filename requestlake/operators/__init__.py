"""DataFrame-to-DataFrame operators: typing, rounds, staging, lookups, incidents, reports and profiles."""
