-- Viral loads by year and by the regimen taken on the day of the test.
WITH
test AS (
    SELECT p.regnum AS id, s.startdate AS day, max(s.result_num) AS result
    FROM visitstandard s JOIN visit v USING (visitid) JOIN patient p ON p.patientid = v.patientid
    JOIN investigation i ON i.investigationid = s.investigationid
    WHERE s.investigationid = 151 AND p.regnum IS NOT NULL AND s.startdate IS NOT NULL AND s.result_num IS NOT NULL
    GROUP BY ALL
),
given AS (
    SELECT p.regnum AS id, a.arvgetdate AS gday, a.arvcombinationid AS cid, a.arvstatusid AS status
    FROM arvpatient a JOIN patient p USING (patientid) JOIN codebook c ON c.codeid = a.arvcombinationid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate IS NOT NULL
),
latest AS (
    SELECT t.*, (SELECT max(gday) FROM given g WHERE g.id = t.id AND g.gday <= t.day) AS gday FROM test t
),
taken AS (
    SELECT l.id, year(l.day) AS year, l.result,
           CASE WHEN l.day - l.gday <= 180 AND NOT coalesce(bool_or(g.status IN (268, 302, 354, 357, 364, 539, 598, 626, 627)), false)
                THEN min(g.cid) END AS cid
    FROM latest l LEFT JOIN given g ON g.id = l.id AND g.gday = l.gday
    GROUP BY l.id, l.day, l.gday, l.result
)
SELECT t.year, t.cid, c.code AS comb, count(*) AS n_tests, count(DISTINCT t.id) AS n_patients,
       count(*) FILTER (t.result < 1000) AS und1000, count(*) FILTER (t.result < 200) AS und200
FROM taken t LEFT JOIN codebook c ON c.codeid = t.cid
GROUP BY ALL
