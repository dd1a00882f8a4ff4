-- The enclosing query's "texts", with the milliseconds that each text states.
SELECT * EXCLUDE (parts),
       if(regexp_full_match(text, '\d{1,2}:([0-5]\d:)?[0-5]\d\.\d{3}'),
          ((coalesce(parts[-4], 0) * 60 + parts[-3]) * 60 + parts[-2]) * 1000 + parts[-1],
          NULL) AS parsed_ms
FROM (SELECT *, try_cast(regexp_split_to_array(text, '[:.]') AS INT[]) AS parts FROM texts)
