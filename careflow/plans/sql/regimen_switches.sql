-- Changes from one regimen to another per year.
WITH
supply AS (
    SELECT p.regnum AS id, a.arvgetdate AS day, a.arvcombinationid AS cid,
           CASE WHEN a.arvstatusid IN (530, 531, 607) THEN 90 WHEN a.arvstatusid IN (599, 600) THEN 180 ELSE 30 END AS days
    FROM arvpatient a JOIN patient p USING (patientid) JOIN codebook c ON c.codeid = a.arvcombinationid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate IS NOT NULL
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627))
),
daily AS (SELECT id, day, min(cid) AS cid FROM supply GROUP BY id, day),
steps AS (SELECT id, day, cid, lag(cid) OVER (PARTITION BY id ORDER BY day) AS prev FROM daily)
SELECT CAST(year(day) AS INTEGER) AS year, prev AS from_cid, cid AS to_cid, any_value(a.code) AS from_comb, any_value(b.code) AS to_comb,
       count(*) AS n_switches, count(DISTINCT id) AS n_patients
FROM steps LEFT JOIN codebook a ON a.codeid = prev LEFT JOIN codebook b ON b.codeid = cid
WHERE prev <> cid GROUP BY 1, 2, 3
