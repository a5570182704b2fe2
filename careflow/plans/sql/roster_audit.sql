-- Findings on the registration numbers of the treatment roster.
WITH entries AS (
    SELECT CAST(TRY_CAST(trim(id) AS DOUBLE) AS BIGINT) AS id FROM art_roster
    WHERE TRY_CAST(trim(id) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(id) AS DOUBLE) = floor(TRY_CAST(trim(id) AS DOUBLE))
),
ids AS (SELECT id, count(*) AS n FROM entries GROUP BY id),
last AS (
    SELECT id, s FROM (
        SELECT p.regnum AS id, v.patstatustid AS s, row_number() OVER (PARTITION BY p.regnum ORDER BY v.visitdate DESC NULLS FIRST, v.patstatustid DESC) AS rn
        FROM visit v JOIN patient p USING (patientid) WHERE v.patstatustid <> 251 AND p.regnum IS NOT NULL) WHERE rn = 1
)
SELECT id, 'repeated' AS finding FROM ids WHERE n > 1
UNION ALL SELECT id, 'unknown' FROM ids WHERE id NOT IN (SELECT regnum FROM patient WHERE regnum IS NOT NULL)
UNION ALL SELECT id, 'anonymous' FROM ids WHERE id IN (SELECT id FROM anonymous_ids)
UNION ALL SELECT id, 'dead' FROM ids WHERE id IN (SELECT regnum FROM patient)
    AND id NOT IN (SELECT regnum FROM patient WHERE regnum IS NOT NULL AND (deathdate IS NULL OR year(deathdate) > 2023))
UNION ALL SELECT id, 'left' FROM ids WHERE id IN (SELECT id FROM last WHERE s = 255)
UNION ALL SELECT id, 'not_dispensed' FROM ids
    WHERE id NOT IN (SELECT regnum FROM arvpatient JOIN patient USING (patientid) WHERE regnum IS NOT NULL AND year(arvgetdate) = 2023)
