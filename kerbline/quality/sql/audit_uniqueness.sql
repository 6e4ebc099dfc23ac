-- Repeated ids, and repeated times within sessions.
SELECT count(*) AS total_events,
       count(DISTINCT nullif(event_id, '')) AS unique_event_ids,
       count(nullif(event_id, '')) - unique_event_ids AS duplicate_event_count,
       total_events - (SELECT count(*) FROM (SELECT DISTINCT session_id, event_time FROM bronze_events))
           AS duplicate_timestamp_count,
       coalesce(100 * unique_event_ids / nullif(total_events, 0), 0) AS uniqueness_rate_pct
FROM bronze_events
