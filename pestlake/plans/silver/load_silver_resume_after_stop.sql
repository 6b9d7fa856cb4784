SELECT source_file, accepted, errors, count(socrata_id) AS current_rows
FROM {{load_metrics}} LEFT JOIN {{loaded_rows}} USING (source_file)
GROUP BY ALL
