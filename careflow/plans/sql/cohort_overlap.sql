-- Members of every two groups per month, by joining the groups' members.
WITH
seen AS (SELECT v.visitdate AS day, p.regnum AS id FROM visit v JOIN patient p USING (patientid)),
treated AS (
    SELECT a.arvgetdate AS day, p.regnum AS id FROM arvpatient a JOIN codebook c ON c.codeid = a.arvcombinationid JOIN patient p USING (patientid)
    WHERE a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627)
),
lab AS (
    SELECT l.startdate AS day, p.regnum AS id, l.investigationid AS test, l.result_num AS result
    FROM visitstandard l JOIN investigation i USING (investigationid) JOIN visit v USING (visitid) JOIN patient p USING (patientid)
),
events AS (
    SELECT 'seen' AS grp, day, id FROM seen UNION ALL SELECT 'treated', day, id FROM treated
    UNION ALL SELECT 'vl_tested', day, id FROM lab WHERE test = 151 UNION ALL SELECT 'cd4_tested', day, id FROM lab WHERE test = 157
    UNION ALL SELECT 'suppressed', day, id FROM lab WHERE test = 151 AND result < 1000
),
member AS (SELECT DISTINCT grp, CAST(date_trunc('month', day) AS DATE) AS month, id FROM events WHERE day IS NOT NULL AND id IS NOT NULL),
size AS (SELECT grp, month, count(*) AS n FROM member GROUP BY ALL),
both_in AS (SELECT a.month, a.grp AS a, b.grp AS b, count(*) AS n FROM member a JOIN member b USING (month, id) WHERE a.grp < b.grp GROUP BY ALL),
name AS (SELECT unnest(['seen', 'treated', 'vl_tested', 'cd4_tested', 'suppressed']) AS grp),
pair AS (SELECT DISTINCT s.month, least(s.grp, o.grp) AS a, greatest(s.grp, o.grp) AS b FROM size s JOIN name o ON o.grp <> s.grp)
SELECT p.month, p.a AS group_a, p.b AS group_b, coalesce(x.n, 0) AS n_a, coalesce(y.n, 0) AS n_b, coalesce(z.n, 0) AS n_both
FROM pair p LEFT JOIN size x ON x.month = p.month AND x.grp = p.a LEFT JOIN size y ON y.month = p.month AND y.grp = p.b
LEFT JOIN both_in z ON z.month = p.month AND z.a = p.a AND z.b = p.b
