-- The inspections that have a site.
FROM {{bucketed_inspections}} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
