-- Kaplan-Meier survival after registration by first CD4.
WITH
cd4 AS (
    SELECT id, r FROM (
        SELECT p.regnum AS id, s.result_num AS r, row_number() OVER (PARTITION BY p.regnum ORDER BY s.startdate NULLS LAST, s.result_num) AS rn
        FROM visitstandard s JOIN visit v USING (visitid) JOIN patient p ON p.patientid = v.patientid
        WHERE s.investigationid = 157 AND s.result_num IS NOT NULL AND p.regnum IS NOT NULL) WHERE rn = 1
),
seen AS (
    SELECT p.regnum AS id, max(v.visitdate) AS d FROM visit v JOIN patient p USING (patientid)
    WHERE v.patstatustid IS NOT NULL AND v.patstatustid <> 251 AND v.visitdate <= DATE '2023-12-31' GROUP BY 1
),
people AS (
    SELECT CASE WHEN cd4.r < 200 THEN '<200' WHEN cd4.r >= 200 THEN '200+' ELSE 'unknown' END AS g,
           coalesce(p.deathdate <= DATE '2023-12-31', false) AS died,
           CASE WHEN p.deathdate <= DATE '2023-12-31' THEN p.deathdate - p.regdate WHEN seen.d > p.regdate THEN seen.d - p.regdate ELSE 0 END AS t
    FROM patient p LEFT JOIN cd4 ON cd4.id = p.regnum LEFT JOIN seen ON seen.id = p.regnum
    WHERE p.regnum IS NOT NULL AND p.regdate <= DATE '2023-12-31' AND (p.deathdate IS NULL OR p.deathdate >= p.regdate)
      AND p.regnum NOT IN (SELECT id FROM anonymous_ids WHERE id IS NOT NULL)
),
deaths AS (SELECT g, t, count(*) AS deaths FROM people WHERE died GROUP BY g, t),
risk AS (SELECT d.g, d.t, d.deaths, count(*) AS at_risk FROM deaths d JOIN people p ON p.g = d.g AND p.t >= d.t GROUP BY 1, 2, 3)
SELECT a.g AS cd4_200, CAST(a.t AS INTEGER) AS t, a.at_risk, a.deaths, product(1 - b.deaths / b.at_risk) AS survival
FROM risk a JOIN risk b ON b.g = a.g AND b.t <= a.t GROUP BY 1, 2, 3, 4
