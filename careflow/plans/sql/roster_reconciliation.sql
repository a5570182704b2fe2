-- December-treated ids against roster ids, both ways.
WITH
treated AS (
    SELECT DISTINCT p.regnum AS id FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357))
),
roster AS (
    SELECT DISTINCT CAST(TRY_CAST(trim(id) AS DOUBLE) AS BIGINT) AS id FROM art_roster
    WHERE TRY_CAST(trim(id) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(id) AS DOUBLE) = floor(TRY_CAST(trim(id) AS DOUBLE))
)
SELECT id, 'derived_only' AS side FROM treated WHERE id NOT IN (SELECT id FROM roster)
UNION ALL SELECT id, 'roster_only' FROM roster WHERE id NOT IN (SELECT id FROM treated)
