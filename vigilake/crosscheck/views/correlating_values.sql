-- The distinct values of stored events, where correlation is not switched off.
SELECT DISTINCT id, orgc_id, indicator
FROM intel_events JOIN live_indicators ON attribute_event_id = id
WHERE disable_correlation IS NOT TRUE AND attribute_disable_correlation IS NOT TRUE
