SELECT * FROM ${ingest_drivers}
    AS source (driverId, driverRef, number, code, forename, surname, dob, nationality, url)
