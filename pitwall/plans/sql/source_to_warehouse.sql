-- The fact with each stored table shadowed by its delivered form.
WITH circuits AS ${ingest_circuits},
races AS ${ingest_races},
constructors AS ${ingest_constructors},
drivers AS ${ingest_drivers},
results AS ${ingest_results},
qualifying AS ${ingest_qualifying}
SELECT * FROM ${fact_races_results}
