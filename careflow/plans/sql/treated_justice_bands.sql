-- Roster patients by the justice ministry's age bands.
WITH roster AS (
    SELECT DISTINCT CAST(TRY_CAST(trim(id) AS DOUBLE) AS BIGINT) AS id FROM art_roster
    WHERE TRY_CAST(trim(id) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(id) AS DOUBLE) = floor(TRY_CAST(trim(id) AS DOUBLE))
),
people AS (SELECT 2023 - year(birthdate) AS age, transferid FROM patient WHERE regdate <= DATE '2023-12-31' AND regnum IN (SELECT id FROM roster))
SELECT CASE WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age >= 65 THEN '65+'
            WHEN age IS NOT NULL THEN (age // 5 * 5) || '-' || (age // 5 * 5 + 4) END AS band,
       count(*) AS n, count(*) FILTER (WHERE transferid = 47) AS n_idu
FROM people GROUP BY 1
