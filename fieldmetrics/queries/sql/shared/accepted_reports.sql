-- The harvest reports that a build stores.
SELECT * FROM $known_reports
WHERE period_type IN ('DAILY', 'WEEKLY', 'MONTHLY')
  AND abs(coalesce(per_ha, 0)) < 100000 AND abs(coalesce(attainment, 0)) < 10000
