-- Every covered day of every supply, counted per month and drug.
WITH
supply AS (
    SELECT DISTINCT * FROM arvpatient
    WHERE arvgetdate IS NOT NULL AND (arvstatusid IS NULL OR arvstatusid NOT IN (268, 302, 354, 357, 364, 539, 598, 626, 627))
),
named AS (
    SELECT row_number() OVER () AS supply, s.arvgetdate, c.code,
           CASE WHEN arvstatusid IN (530, 531, 607) THEN 90 WHEN arvstatusid IN (599, 600) THEN 180 ELSE 30 END AS days
    FROM supply s JOIN codebook c ON c.codeid = s.arvcombinationid
),
of_drug AS (
    SELECT DISTINCT supply, arvgetdate, days, trim(drug) AS drug
    FROM (SELECT *, unnest(string_split(code, '+')) AS drug FROM named) WHERE trim(drug) <> ''
),
by_day AS (SELECT *, unnest(range(days)) AS k FROM of_drug)
SELECT CAST(date_trunc('month', arvgetdate + CAST(k AS INTEGER)) AS DATE) AS month, drug, count(*) AS patient_days,
       count(*) FILTER (WHERE k = 0) AS handed_out
FROM by_day GROUP BY ALL
