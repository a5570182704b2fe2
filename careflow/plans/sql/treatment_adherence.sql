-- Days of 2023 with medication in hand, counted day by day.
WITH
lv AS (
    SELECT id, vstatus FROM (
        SELECT p.regnum AS id, v.patstatustid AS vstatus,
               row_number() OVER (PARTITION BY p.regnum ORDER BY v.visitdate DESC NULLS FIRST, v.patstatustid DESC NULLS FIRST) AS rn
        FROM visit v JOIN patient p USING (patientid) WHERE p.regnum IS NOT NULL) WHERE rn = 1
),
living AS (
    SELECT p.*, p.regnum AS id FROM patient p LEFT JOIN lv ON lv.id = p.regnum
    WHERE p.regnum IS NOT NULL AND p.regdate <= DATE '2023-12-31' AND (p.deathdate IS NULL OR p.deathdate > DATE '2023-12-31')
      AND p.regnum NOT IN (SELECT id FROM anonymous_ids WHERE id IS NOT NULL) AND (lv.vstatus IS NULL OR lv.vstatus <> 255)
),
supply AS (
    SELECT p.regnum AS id, a.arvgetdate AS day, a.arvcombinationid AS cid,
           CASE WHEN a.arvstatusid IN (530, 531, 607) THEN 90 WHEN a.arvstatusid IN (599, 600) THEN 180 ELSE 30 END AS days
    FROM arvpatient a JOIN patient p USING (patientid) JOIN codebook c ON c.codeid = a.arvcombinationid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate IS NOT NULL
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627))
),
first AS (SELECT id, greatest(min(day), DATE '2023-01-01') AS f FROM supply WHERE day <= DATE '2023-12-31' GROUP BY id),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
covered AS (
    SELECT s.id, count(DISTINCT d) AS n FROM supply s JOIN days ON d >= s.day AND d < s.day + s.days
    WHERE s.day <= DATE '2023-12-31' GROUP BY s.id
)
SELECT f.id, CAST(DATE '2023-12-31' - f AS INTEGER) + 1 AS days_due, CAST(coalesce(n, 0) AS INTEGER) AS days_covered,
       coalesce(n, 0) / (DATE '2023-12-31' - f + 1) AS share
FROM first f LEFT JOIN covered c ON c.id = f.id WHERE f.id IN (SELECT id FROM living)
