-- Starters by recorded date against starters by status, both ways.
WITH
sr AS (
    SELECT p.regnum AS id, min(a.arvstatusid) AS arvfst, max(a.arvstatusid) AS rearvt
    FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND year(a.arvgetdate) = 2023 AND a.arvstatusid IN (266, 267)
    GROUP BY p.regnum
),
a AS (SELECT DISTINCT regnum AS id FROM patient WHERE regnum IS NOT NULL AND year(arvdate) = 2023),
b AS (SELECT id FROM sr WHERE arvfst = 266)
SELECT id, 'record_only' AS side FROM a WHERE id NOT IN (SELECT id FROM b)
UNION ALL SELECT id, 'status_only' FROM b WHERE id NOT IN (SELECT id FROM a)
