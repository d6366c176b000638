"""DataFrame-to-DataFrame operators: cleaning, stations, joins, merges, audits."""
