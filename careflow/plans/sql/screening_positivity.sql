-- Screenings per type and year by result class, with the share of positives.
WITH
s AS (
    SELECT DISTINCT p.regnum, s.screeningdate AS scrd, s.result, s.vaccinationid
    FROM patient p JOIN visit v ON v.patientid = p.patientid
    JOIN visitscreening s ON s.visitid = v.visitid JOIN codebook c ON c.codeid = s.vaccinationid
),
k AS (
    SELECT *, year(scrd) AS year,
           CASE WHEN lower(trim(result)) IN ('positive', 'pos', 'положительный') THEN 'positive'
                WHEN lower(trim(result)) IN ('negative', 'neg', 'отрицательный') THEN 'negative'
                WHEN lower(trim(result)) = 'indeterminate' THEN 'indeterminate'
                ELSE 'unknown' END AS cls
    FROM s
),
g AS (
    SELECT vaccinationid, year, count(*) AS screenings,
           count(*) FILTER (WHERE cls = 'positive') AS positive,
           count(*) FILTER (WHERE cls = 'negative') AS negative,
           count(*) FILTER (WHERE cls = 'indeterminate') AS indeterminate,
           count(*) FILTER (WHERE cls = 'unknown') AS unknown,
           count(DISTINCT regnum) FILTER (WHERE cls = 'positive') AS patients_positive
    FROM k GROUP BY vaccinationid, year
),
lab AS (SELECT codeid, min(code) AS screening FROM codebook GROUP BY codeid)
SELECT g.vaccinationid, lab.screening, g.year, screenings, positive, negative, indeterminate, unknown,
       CASE WHEN positive + negative > 0 THEN round_even(positive * 100.0 / (positive + negative), 1) END AS positivity_pct,
       patients_positive
FROM g LEFT JOIN lab ON lab.codeid = g.vaccinationid
