-- Every schema error of every line and message.
-- uses: json_inputs, v1_fields
WITH expected AS (
    SELECT feed, arrival_seq, doc, unnest((SELECT list(v1_fields) FROM v1_fields), max_depth := 2)
    FROM json_inputs
    WHERE doc IS NOT NULL
), members AS (
    SELECT * EXCLUDE (doc), json_extract(doc, '$.' || path) AS found
    FROM expected
    WHERE NOT contains(path, '.') OR json_type(doc, '$.' || split_part(path, '.', 1)) = 'OBJECT'
), elements AS (
    SELECT * EXCLUDE (place) REPLACE (
        path || '.' || place AS path, 'number' AS kind, json_extract(found, '$[' || place || ']') AS found)
    FROM (SELECT *, unnest(range(json_array_length(found)::BIGINT)) AS place FROM members WHERE kind = 'wheels')
), typed AS (
    SELECT *, json_type(found) AS is_a,
           CASE WHEN is_a IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN found::DOUBLE END AS amount
    FROM (FROM members UNION ALL BY NAME FROM elements)
)
SELECT feed, arrival_seq, path AS field_path, unnest(list_distinct([
    CASE WHEN required AND is_a IS NULL THEN 'required' END,
    CASE WHEN is_a IS NOT NULL AND NOT CASE kind
        WHEN 'string' THEN is_a = 'VARCHAR'
        WHEN 'number' THEN amount IS NOT NULL
        WHEN 'integer' THEN coalesce(amount = floor(amount), false)
        WHEN 'boolean' THEN is_a = 'BOOLEAN'
        WHEN 'object' THEN is_a = 'OBJECT'
        ELSE is_a = 'ARRAY' END THEN 'type' END,
    CASE WHEN choices IS NOT NULL AND (is_a != 'VARCHAR' OR NOT list_contains(choices, found ->> '$')) THEN 'enum' END,
    CASE WHEN kind != 'wheels' AND amount < low THEN 'minimum' END,
    CASE WHEN kind != 'wheels' AND amount > high THEN 'maximum' END,
    CASE WHEN path IN ('session_id', 'event_id', 'car_id') AND (found ->> '$') = '' THEN 'min_length' END,
    CASE WHEN kind = 'wheels' AND is_a = 'ARRAY' AND json_array_length(found) != 4 THEN 'length' END
])) AS rule
FROM typed
UNION ALL
SELECT feed, arrival_seq, 'root', 'type' FROM json_inputs WHERE doc IS NULL
