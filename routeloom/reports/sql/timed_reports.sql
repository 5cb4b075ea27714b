-- uses: landed_reports
-- The landed reports with the later of the times at which they were polled and landed.
SELECT *, greatest(consumed_at, CASE
    WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?')
        THEN TRY_CAST(event_timestamp AS TIMESTAMP)
END) AS seen_at
FROM landed_reports
