WITH archived AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(digest_bits, place, 5))::INT + 1]
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM archived
