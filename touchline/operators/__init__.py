"""DataFrame-to-DataFrame operators: ingest, cleaning, joins, checks, reports."""
