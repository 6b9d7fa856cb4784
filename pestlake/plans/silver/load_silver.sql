-- Without the ids, whose values are open for new rows.
SELECT * EXCLUDE (source_file, pos) FROM {{loaded_rows}}
