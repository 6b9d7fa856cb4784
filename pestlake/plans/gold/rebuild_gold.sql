WITH merged AS {{upsert_if_newer}}
FROM (WITH inspections AS (FROM merged) FROM {{all_summaries}})
