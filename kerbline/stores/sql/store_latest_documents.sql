-- The thousand newest stored events in time order.
-- uses: readable_documents
SELECT * EXCLUDE (tire_wear), row_number() OVER (ORDER BY event_ts NULLS FIRST, doc_id)::INT AS row_no
FROM (FROM readable_documents ORDER BY doc_id DESC LIMIT 1000)
