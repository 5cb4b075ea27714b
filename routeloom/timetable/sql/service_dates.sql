WITH patterns AS (
    SELECT
        agency, feed_id, service_id,
        [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags,
        unnest(generate_series(
            try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY
        ))::DATE AS service_date
    FROM feed_calendar
    WHERE regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
), exceptions AS (
    SELECT agency, feed_id, service_id, try_strptime(exception_date, '%Y%m%d')::DATE AS service_date, exception_type
    FROM feed_calendar_dates
    WHERE regexp_full_match(exception_date, '\d{8}')
)
SELECT *
FROM (
    SELECT * EXCLUDE (flags) FROM patterns WHERE flags[isodow(service_date)] = '1'
    UNION
    SELECT * EXCLUDE (exception_type) FROM exceptions WHERE coalesce(exception_type, '1') = '1'
    EXCEPT
    SELECT * EXCLUDE (exception_type) FROM exceptions WHERE exception_type = '2'
)
WHERE service_id IS NOT NULL AND service_date IS NOT NULL
