-- Reasons why patients of one report's cohort are missing from another's.
WITH
last_status AS (
    SELECT p.regnum AS id,
           first(v.patstatustid ORDER BY v.visitdate DESC NULLS FIRST, v.patstatustid DESC NULLS FIRST) AS of_all,
           first(v.patstatustid ORDER BY v.visitdate DESC NULLS FIRST, v.patstatustid DESC) FILTER (WHERE v.patstatustid <> 251) AS of_annual,
           first(v.patstatustid ORDER BY v.visitdate DESC, v.patstatustid DESC NULLS FIRST)
               FILTER (WHERE v.visitdate < DATE '2021-02-17' AND p.regdate < DATE '2021-01-01') AS of_legacy
    FROM visit v JOIN patient p USING (patientid) WHERE p.regnum IS NOT NULL GROUP BY p.regnum
),
people AS (
    SELECT p.*, l.* EXCLUDE (id) FROM patient p LEFT JOIN last_status l ON l.id = p.regnum
    WHERE p.regnum IS NOT NULL AND p.regnum NOT IN (SELECT id FROM anonymous_ids WHERE id IS NOT NULL)
),
failed AS (
    SELECT patientid, 'cascade' AS report, 'registration' AS reason FROM people WHERE regdate IS NULL OR year(regdate) > 2023
    UNION ALL SELECT patientid, 'cascade', 'death' FROM people WHERE year(deathdate) <= 2023
    UNION ALL SELECT patientid, 'cascade', 'emigration' FROM people WHERE of_all = 255
    UNION ALL SELECT patientid, 'annual', 'registration' FROM people WHERE regdate IS NULL OR year(regdate) > 2023
    UNION ALL SELECT patientid, 'annual', 'death' FROM people WHERE year(deathdate) <= 2023
    UNION ALL SELECT patientid, 'annual', 'emigration' FROM people WHERE of_annual = 255
    UNION ALL SELECT patientid, 'legacy', 'registration' FROM people WHERE regdate IS NULL OR regdate >= DATE '2023-04-01'
    UNION ALL SELECT patientid, 'legacy', 'death' FROM people WHERE deathfixdate <= DATE '2023-04-01'
    UNION ALL SELECT patientid, 'legacy', 'emigration' FROM people WHERE of_legacy = 255
)
SELECT * FROM failed
WHERE patientid NOT IN (SELECT patientid FROM failed GROUP BY patientid HAVING count(DISTINCT report) = 3)
