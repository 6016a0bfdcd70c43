-- The ingested event table: one row per distinct event_id, as delivered.
SELECT DISTINCT ON (event_id) event_id, order_id, milestone, event_ts, ingest_ts, region, branch, wok, sto_co,
       order_type, service_id, product_commercial_name
FROM order_milestones
