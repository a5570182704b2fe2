-- Runs of viral loads of 1000 or more on treatment that last 90 days or more.
WITH
started AS (SELECT regnum AS id, min(arvdate) AS start FROM patient WHERE regnum IS NOT NULL GROUP BY regnum),
tests AS (
    SELECT p.regnum AS id, s.startdate AS day, max(s.result_num) AS v
    FROM visitstandard s JOIN visit USING (visitid) JOIN patient p ON p.patientid = visit.patientid JOIN started t ON t.id = p.regnum
    WHERE s.investigationid = 151 AND s.result_num IS NOT NULL AND s.startdate <= DATE '2023-12-31' AND s.startdate >= t.start + 180
    GROUP BY 1, 2
),
-- A run starts at a high test that follows none or a low one.
firsts AS (
    SELECT id, day AS run_start FROM (SELECT *, lag(v) OVER (PARTITION BY id ORDER BY day) AS before FROM tests)
    WHERE v >= 1000 AND (before IS NULL OR before < 1000)
),
bounds AS (
    SELECT id, run_start, (SELECT min(day) FROM tests t WHERE t.id = f.id AND t.day > f.run_start AND t.v < 1000) AS ended FROM firsts f
)
SELECT b.id, b.run_start, min(t.day) FILTER (WHERE t.day >= b.run_start + 90) AS confirmed, count(*) AS n_tests, max(t.v) AS peak, b.ended
FROM bounds b JOIN tests t ON t.id = b.id AND t.day >= b.run_start AND (b.ended IS NULL OR t.day < b.ended)
GROUP BY b.id, b.run_start, b.ended HAVING max(t.day) >= b.run_start + 90
