-- The scorecard of all audits.
-- uses: audit_schema_compliance, audit_completeness, audit_uniqueness, audit_boundaries, audit_monotonicity
SELECT count(*) AS total_events,
       (SELECT compliance_rate_pct FROM audit_schema_compliance) AS schema_compliance_pct,
       (SELECT 100 - max(missing_pct) FROM audit_completeness) AS completeness_pct,
       (SELECT uniqueness_rate_pct FROM audit_uniqueness) AS uniqueness_pct,
       (SELECT max(boundary_compliance_pct) FROM audit_boundaries) AS boundary_compliance_pct,
       (SELECT monotonicity_compliance_pct FROM audit_monotonicity) AS monotonicity_compliance_pct,
       count(*) FILTER (anomaly_flag) AS anomaly_events_count
FROM bronze_events
