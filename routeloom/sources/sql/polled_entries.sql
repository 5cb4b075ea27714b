-- uses: departure_documents
-- Every entry that names its stop, in files of any shape, with its list of routes.
WITH files AS (
    SELECT
        * EXCLUDE (document),
        CASE shape
            WHEN 'single' THEN [document]
            WHEN 'keyed' THEN json_extract(document, '$.departures.*')
            WHEN 'listed' THEN json_extract(document, '$.departures[*]')
            WHEN 'bare' THEN json_extract(document, '$[*]')
        END AS entries
    FROM departure_documents
), entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM files
)
SELECT
    * EXCLUDE (entry),
    entry ->> '$.stop.global_stop_id' AS stop_id,
    entry ->> '$.stop.stop_name' AS stop_name,
    entry ->> '$.stop.city_name' AS city,
    list_filter(
        json_extract(entry, '$.departures.route_departures[*]') || json_extract(entry, '$.departures[*]'),
        lambda route: json_type(route) = 'OBJECT'
    ) AS routes
FROM entries
WHERE (entry ->> '$.stop.global_stop_id') <> ''
