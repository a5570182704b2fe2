-- Patients on treatment per year, new on treatment, and back after a gap of over 90 days between dispensing days.
WITH
d AS (
    SELECT DISTINCT p.regnum AS id, a.arvgetdate AS day
    FROM arvpatient a JOIN patient p ON p.patientid = a.patientid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate IS NOT NULL
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627))
      AND a.arvcombinationid IN (SELECT codeid FROM codebook)
),
g AS (
    SELECT id, day, date_diff('day', lag(day) OVER (PARTITION BY id ORDER BY day), day) AS gap FROM d
),
y AS (
    SELECT id, year(day) AS year,
           bool_or(gap IS NULL) AS is_new,
           bool_or(coalesce(gap > 90, false)) AS returned
    FROM g GROUP BY id, year(day)
)
SELECT year, count(*) AS dispensed,
       count(*) FILTER (WHERE is_new) AS new_on_treatment,
       count(*) FILTER (WHERE returned) AS returned_after_gap,
       round_even(count(*) FILTER (WHERE returned) * 100.0 / count(*), 1) AS pct_returned
FROM y GROUP BY year
