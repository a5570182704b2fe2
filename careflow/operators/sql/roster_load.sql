-- Roster ids read as whole numbers, each once, flagged y.
WITH
roster AS (
    SELECT DISTINCT CAST(TRY_CAST(trim(id) AS DOUBLE) AS BIGINT) AS id FROM art_roster
    WHERE TRY_CAST(trim(id) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(id) AS DOUBLE) = floor(TRY_CAST(trim(id) AS DOUBLE))
)
SELECT id, 'y' AS arv2020 FROM roster
