-- Lowest and highest start-type status per patient in 2023.
WITH
sr AS (
    SELECT p.regnum AS id, min(a.arvstatusid) AS arvfst, max(a.arvstatusid) AS rearvt
    FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND year(a.arvgetdate) = 2023 AND a.arvstatusid IN (266, 267)
    GROUP BY p.regnum
)
SELECT * FROM sr
