-- One row per landed object and schema field, with the value read as text, time and number.
WITH schema AS {{schema_fields}},
objects AS MATERIALIZED (FROM {{read_json_batches}} WHERE kind = 'object'),
given AS (
    SELECT
        * EXCLUDE (raw),
        '/' || if(json_exists(raw, '/' || alias), alias, field) AS pointer,
        json_type(raw, pointer) AS given_as,
        given_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        json_extract_string(raw, pointer) AS spelled
    FROM (
        SELECT source_file, pos, raw, unnest((SELECT list(schema) FROM schema), recursive := true)
        FROM objects
    )
),
pieces AS (
    SELECT
        *,
        regexp_replace(spelled, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare,
        regexp_extract(
            spelled,
            '^(\d{4}-\d\d-\d\d)(?:[Tt_ ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?'
                || '(?:[Zz]|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?$',
            ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        ) AS iso,
        CASE WHEN is_number OR regexp_full_match(spelled, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(spelled AS DECIMAL(27, 12))
        END AS since_1970
    FROM given
),
typed AS (
    SELECT
        *,
        CASE WHEN family = 'time' AND iso.day NOT LIKE '0000%' THEN coalesce(
            make_timestamp(
                round(since_1970 * if(abs(since_1970) > 20000000000, 1000, 1000000))::BIGINT
            ),
            TRY_CAST(iso.day AS DATE)
                + to_minutes(('0' || iso.h)::INT * 60 + ('0' || iso.m)::INT)
                + to_microseconds((iso.s || rpad(iso.fraction, 6, '0'))::BIGINT)
                - to_minutes(
                    if(iso.sign = '-', -1, 1)
                        * (('0' || iso.zone_h)::INT * 60 + ('0' || iso.zone_m)::INT)
                )
        ) END AS moment,
        CASE
            WHEN given_as = 'BOOLEAN' THEN (spelled = 'true')::DOUBLE
            WHEN regexp_full_match(
                bare,
                '(?i)[+-]?(((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)(e[+-]?\d(_?\d)*)?'
                    || '|nan|inf|infinity)'
            ) THEN TRY_CAST(replace(bare, '_', '') AS DOUBLE)
        END AS number
    FROM pieces
)
SELECT
    source_file,
    pos,
    field,
    family,
    given_as IS NOT NULL AS present,
    spelled,
    if(field = 'zip_code', nullif(bare, '0'), bare) AS as_text,
    if(year(moment) BETWEEN 1 AND 9999, moment, NULL) AS as_time,
    if(abs(number) < 1e-10, NULL, number) AS as_number,
    CASE
        WHEN family = 'number' THEN false
        WHEN given_as IS NULL THEN alias IS NOT NULL
        WHEN given_as = 'NULL' THEN field = 'socrata_id'
        WHEN family = 'time' THEN as_time IS NULL
        ELSE given_as <> 'VARCHAR' AND NOT (field = 'zip_code' AND spelled = '0')
    END AS invalid,
    family = 'text' AND contains(spelled, chr(0)) AS unstorable
FROM typed
