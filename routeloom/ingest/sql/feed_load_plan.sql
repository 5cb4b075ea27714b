WITH downloads AS (
    SELECT
        source_file, agency, agency || '_' || strftime(timezone('UTC', fetched_at), '%Y%m%d') AS feed_id,
        (SELECT count(*) FROM landing_stops s WHERE s.agency = a.agency) AS landed_stops
    FROM feed_archives a
), history AS (
    SELECT feed_id, TRY_CAST(last_load_date AS DATE) AS last_date
    FROM load_history
    WHERE regexp_full_match(last_load_date, '\d{4}-\d\d-\d\d')
)
SELECT
    downloads.*,
    if(landed_stops > 0, 'skip', 'load') AS load_action,
    CASE
        WHEN landed_stops > 0 THEN NULL
        WHEN last_date >= DATE '2025-08-01' THEN last_date + 1
        ELSE DATE '2025-08-01'
    END AS start_date
FROM downloads LEFT JOIN history USING (feed_id)
