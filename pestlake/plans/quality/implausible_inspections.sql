FROM (
    SELECT socrata_id, unnest([
        if(approved_date < inspection_date, 'approved_before_inspection', NULL),
        if(inspection_date > created_at, 'inspected_after_publication', NULL),
        if(year(inspection_date) < 2000, 'too_old', NULL),
        if((latitude IS NULL) <> (longitude IS NULL), 'half_located', NULL),
        if(
            latitude NOT BETWEEN 40 AND 41 OR longitude NOT BETWEEN -75 AND -73,
            'outside_city',
            NULL
        ),
        if(zip_code = '00000' OR NOT regexp_full_match(zip_code, '[0-9]{5}'), 'bad_zip', NULL)
    ]) AS rule
    FROM inspections
)
WHERE rule IS NOT NULL
