-- Every schema error of the landed lines.
-- uses: json_errors
SELECT arrival_seq AS line_id, field_path, rule FROM json_errors WHERE feed = 'lines'
