-- The content hash of every distinct stored, delivered or landed document. The canonical text is
-- built token by token. Repeated keys within an object are not resolved here.
WITH texts AS (
    SELECT raw_json AS text FROM raw_studies
    UNION SELECT payload FROM study_feed
    UNION SELECT raw_json FROM landed_records
), tokenized AS (
    SELECT text, regexp_extract_all(
        json_normalize(TRY_CAST(text AS JSON)), '"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|[^"\d-]+'
    ) AS tokens
    FROM texts
    WHERE json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
)
SELECT text, sha256(array_to_string([
    CASE
        WHEN regexp_matches(token, '^-?\d+[.eE]') THEN token::DOUBLE::VARCHAR
        WHEN regexp_matches(token, '[^ -~]|\\u') THEN array_to_string([
            CASE
                WHEN starts_with(piece, '\u') THEN lower(piece)
                WHEN unicode(piece) > 65535 THEN printf(
                    '\u%04x\u%04x',
                    55296 + (unicode(piece) - 65536) // 1024, 56320 + (unicode(piece) & 1023)
                )
                WHEN unicode(piece) > 126 THEN printf('\u%04x', unicode(piece))
                ELSE piece
            END
            FOR piece IN regexp_extract_all(token, '\\u.{4}|\\.|[ -\[\]-~]+|.')
        ], '')
        ELSE token
    END
    FOR token IN tokens
], '')) AS content_hash
FROM tokenized
