-- One recoded row per registered patient.
WITH d AS (
    SELECT regnum AS id, transferid, CASE WHEN genderid = 4 THEN 'M' WHEN genderid IS NOT NULL THEN 'F' END AS sex, CASE WHEN genderid = 4 THEN 'M' WHEN genderid = 5 THEN 'F' END AS sex_strict,
           CAST(2023 - year(birthdate) AS INTEGER) AS age_cal, CAST(floor(date_diff('day', birthdate, DATE '2023-12-31') / 365.25) AS INTEGER) AS age_elapsed
    FROM patient WHERE regnum IS NOT NULL
)
SELECT id, sex, sex_strict, CASE WHEN transferid IS NULL THEN 'OTHER' WHEN transferid = 47 THEN 'IDU' WHEN transferid = 48 AND sex = 'M' THEN 'MHETERO' WHEN transferid = 48 AND sex = 'F' THEN 'FHETERO' WHEN transferid = 49 THEN 'HOMO' WHEN transferid IN (50, 51, 52) THEN 'OTHER' END AS route,
       CASE WHEN transferid = 47 THEN 'IDU' WHEN transferid IS NOT NULL THEN 'OTHER' END AS route_binary,
       age_cal, age_elapsed,
       CASE WHEN age_cal < 15 THEN '<15' WHEN age_cal >= 15 THEN sex || '15+' END AS band_coarse,
       CASE WHEN age_elapsed > -1 AND age_elapsed <= 14 THEN '0-14' WHEN age_elapsed > 14 AND age_elapsed <= 24 THEN '15-24'
            WHEN age_elapsed > 24 AND age_elapsed <= 1000 THEN '25+' END AS band3
FROM d
