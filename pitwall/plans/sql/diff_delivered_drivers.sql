WITH old AS (
    SELECT driver_id, count(*) AS copies, list_sort(list(DISTINCT COLUMNS(* EXCLUDE (driver_id))))
    FROM drivers WHERE driver_id IS NOT NULL GROUP BY driver_id
), new AS (
    SELECT driver_id, count(*) AS copies, list_sort(list(DISTINCT COLUMNS(* EXCLUDE (driver_id))))
    FROM ${ingest_drivers} WHERE driver_id IS NOT NULL GROUP BY driver_id
), compared AS (
    SELECT driver_id, coalesce(old.copies, 0) AS stored_rows,
           coalesce(new.copies, 0) AS delivered_rows,
           concat_ws(',',
               if(old.driver_ref = new.driver_ref, NULL, 'driver_ref'),
               if(old.number = new.number, NULL, 'number'),
               if(old.code = new.code, NULL, 'code'),
               if(old.forename = new.forename, NULL, 'forename'),
               if(old.surname = new.surname, NULL, 'surname'),
               if(old.driver_birthdate = new.driver_birthdate, NULL, 'driver_birthdate'),
               if(old.nationality = new.nationality, NULL, 'nationality'),
               if(old.url = new.url, NULL, 'url')) AS differing
    FROM old FULL JOIN new USING (driver_id)
)
SELECT driver_id,
       CASE WHEN stored_rows = 0 THEN 'new' WHEN delivered_rows = 0 THEN 'not_delivered'
            WHEN differing <> '' THEN 'changed' ELSE 'same' END AS status,
       stored_rows, delivered_rows, if(status = 'changed', differing, NULL) AS changed_columns
FROM compared
