-- Stored readings that break the column rules, with the broken rules in rule order.
SELECT id, violations FROM (
  SELECT id, list_filter([
      CASE WHEN length(device_type) > 50 THEN 'device_type_length' END,
      CASE WHEN status NOT IN ('normal', 'warning', 'malfunction') THEN 'status_domain' END,
      CASE WHEN length(status) > 20 THEN 'status_length' END
    ], lambda v: v IS NOT NULL) AS violations
  FROM sensor_readings
) WHERE len(violations) > 0
