-- Of pages with equal payloads of at least 1000 bytes, all revisit the one with the largest id.
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM grouped
