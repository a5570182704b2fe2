-- The cascade of every year up to 2023, each worked out on its own.
WITH
years AS (SELECT CAST(unnest(generate_series(min(year(regdate)), 2023)) AS INTEGER) AS y FROM patient WHERE regnum IS NOT NULL),
visits AS (SELECT DISTINCT p.regnum AS id, v.visitdate AS d, v.patstatustid AS s FROM visit v JOIN patient p USING (patientid) WHERE p.regnum IS NOT NULL AND v.visitdate IS NOT NULL),
last AS (
    SELECT y, id, s FROM (SELECT y, id, s, row_number() OVER (PARTITION BY y, id ORDER BY d DESC, s DESC NULLS FIRST) AS rn FROM years JOIN visits ON year(d) <= y) WHERE rn = 1
),
art AS (
    SELECT DISTINCT year(a.arvgetdate) AS y, p.regnum AS id FROM arvpatient a JOIN patient p USING (patientid) JOIN codebook c ON c.codeid = a.arvcombinationid
    WHERE month(a.arvgetdate) = 12 AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627)) AND p.regnum IS NOT NULL
),
vl AS (
    SELECT y, id, r FROM (
        SELECT year(s.startdate) AS y, p.regnum AS id, s.result_num AS r,
               row_number() OVER (PARTITION BY year(s.startdate), p.regnum ORDER BY s.startdate DESC, s.result_num DESC NULLS FIRST) AS rn
        FROM visitstandard s JOIN visit v USING (visitid) JOIN patient p ON p.patientid = v.patientid JOIN investigation i ON i.investigationid = s.investigationid
        WHERE s.investigationid = 151 AND s.startdate IS NOT NULL AND p.regnum IS NOT NULL) WHERE rn = 1
),
people AS (
    SELECT years.y, p.regnum AS id FROM years JOIN patient p ON year(p.regdate) <= years.y AND (p.deathdate IS NULL OR year(p.deathdate) > years.y)
    WHERE p.regnum IS NOT NULL AND p.regnum NOT IN (SELECT id FROM anonymous_ids WHERE id IS NOT NULL)
)
SELECT years.y AS year, count(p.id) AS diagnosed, count(l.id) AS in_care, count(art.id) AS on_art, count(vl.id) AS tested,
       count(*) FILTER (WHERE vl.r < 1000) AS und1000, count(*) FILTER (WHERE vl.r < 200) AS und200
FROM years LEFT JOIN (SELECT p.* FROM people p LEFT JOIN last l ON l.y = p.y AND l.id = p.id WHERE l.s IS NULL OR l.s <> 255) p ON p.y = years.y
LEFT JOIN last l ON l.y = p.y AND l.id = p.id LEFT JOIN art ON art.y = p.y AND art.id = p.id LEFT JOIN vl ON vl.y = p.y AND vl.id = p.id
GROUP BY years.y
