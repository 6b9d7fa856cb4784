-- Nothing of the stopped run remains, so this is an ingest of the later source.
WITH feed_records AS (FROM feed_records_later)
FROM {{ingest_feed_to_bronze}}
