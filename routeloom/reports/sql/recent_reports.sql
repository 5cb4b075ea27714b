-- uses: timed_reports
SELECT * FROM timed_reports WHERE seen_at >= TIMESTAMP '2025-11-24 18:00:00'
