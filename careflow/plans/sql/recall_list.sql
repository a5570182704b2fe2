-- Patients overdue for a visit, a viral load or a refill on 2023-12-31.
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
actions AS (
    SELECT 'visit' AS action, 365 AS days UNION ALL SELECT 'viral_load', 365 UNION ALL SELECT 'refill', 28
),
events AS (
    SELECT 'visit' AS action, p.regnum AS id, v.visitdate AS day FROM visit v JOIN patient p USING (patientid) WHERE v.visitdate <= DATE '2023-12-31'
    UNION ALL
    SELECT 'viral_load', p.regnum, s.startdate FROM visitstandard s JOIN visit v USING (visitid) JOIN patient p ON p.patientid = v.patientid
    WHERE s.investigationid = 151 AND s.startdate <= DATE '2023-12-31' AND 151 IN (SELECT investigationid FROM investigation)
    UNION ALL
    SELECT 'refill', id, day + days FROM supply WHERE day <= DATE '2023-12-31'
),
latest AS (SELECT action, id, max(day) AS since FROM events GROUP BY action, id)
SELECT l.patientid, l.id, coalesce(d.fname, 'NA') || ' ' || coalesce(d.lname, 'NA') AS doctorname, a.action, e.since
FROM living l CROSS JOIN actions a LEFT JOIN latest e ON e.id = l.id AND e.action = a.action
LEFT JOIN personell d ON d.personellid = l.doctorid
WHERE e.since IS NULL OR DATE '2023-12-31' - e.since > a.days
