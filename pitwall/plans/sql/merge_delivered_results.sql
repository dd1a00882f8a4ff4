WITH delivered AS (
    SELECT * EXCLUDE (modified_at, object_key, record_no) FROM ${delivered_results}
    WHERE result_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY result_id ORDER BY modified_at DESC, object_key DESC, record_no DESC) = 1
)
SELECT *, if(result_id IN (SELECT result_id FROM results), 'replaced', 'inserted') AS merge_action
FROM delivered
UNION ALL
SELECT *, 'kept' FROM results ANTI JOIN delivered USING (result_id)
