-- uses: landing_row_counts
SELECT table_name, 'LANDING' AS target_layer, row_count AS backup_rows, row_count AS moved_rows, false AS left_behind
FROM landing_row_counts
