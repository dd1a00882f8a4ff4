SELECT * FROM ${ingest_constructors} AS source (constructorId, constructorRef)
