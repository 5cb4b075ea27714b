-- uses: recent_messages
SELECT * FROM recent_messages WHERE departure_id NOT IN (SELECT 'STREAM_' || id FROM landing_departures)
