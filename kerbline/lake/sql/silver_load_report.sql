-- What becomes of the archive's rows in each of four loads, and in a fifth without any.
-- uses: screened_events
WITH loaded AS (
    SELECT 1 + len([cut FOR cut IN [1000000000000, 1561000000000, 2100000000000] IF arrival_seq >= cut]) AS load_no,
           floor(epoch(ingested_at) / 86400) AS file,
           coalesce(reason, CASE WHEN event_id IN (FROM seen_events) THEN 'duplicate' END, 'accepted') AS outcome
    FROM screened_events
    WHERE feed = 'table'
)
SELECT load_no, count(DISTINCT file) AS new_files_processed, count(outcome) AS total_processed,
       count(*) FILTER (outcome = 'accepted') AS valid_count,
       count(*) FILTER (outcome != 'accepted') AS quarantine_count,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_count
FROM range(1, 6) AS loads (load_no) LEFT JOIN loaded USING (load_no)
GROUP BY load_no
