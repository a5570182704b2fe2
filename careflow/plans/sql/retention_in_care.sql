-- Patients seen in a year and how many, still alive and in the country, are seen the next year.
WITH
seen AS (
    SELECT p.regnum AS id, year(v.visitdate) AS year, bool_or(coalesce(v.patstatustid = 255, false)) AS left_country
    FROM visit v JOIN patient p ON p.patientid = v.patientid
    WHERE v.visitdate IS NOT NULL AND p.regnum IS NOT NULL
    GROUP BY p.regnum, year(v.visitdate)
),
deaths AS (
    SELECT regnum AS id, min(year(deathdate)) AS death_year FROM patient WHERE regnum IS NOT NULL GROUP BY regnum
),
r AS (
    SELECT s.year,
           coalesce(d.death_year <= s.year + 1, false) AS died,
           s.left_country AND NOT coalesce(d.death_year <= s.year + 1, false) AS gone,
           EXISTS (SELECT 1 FROM seen n WHERE n.id = s.id AND n.year = s.year + 1) AS back
    FROM seen s LEFT JOIN deaths d ON d.id = s.id
    WHERE s.year + 1 IN (SELECT year FROM seen)
),
g AS (
    SELECT year, count(*) AS seen, count(*) FILTER (WHERE died) AS died, count(*) FILTER (WHERE gone) AS "left",
           count(*) FILTER (WHERE NOT died AND NOT gone AND back) AS retained
    FROM r GROUP BY year
)
SELECT year, seen, died, "left", seen - died - "left" AS eligible, retained,
       CASE WHEN seen - died - "left" > 0 THEN round_even(retained * 100.0 / (seen - died - "left"), 1) END AS pct_retained
FROM g
