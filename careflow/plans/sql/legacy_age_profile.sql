-- Legacy-extracted patients by three-way age band at the cut-off.
WITH p AS (
    SELECT CAST(floor(date_diff('day', birthdate, DATE '2023-04-01') / 365.25) AS INTEGER) AS age FROM patient WHERE regnum IS NOT NULL AND regdate < DATE '2023-04-01'
), b AS (SELECT CASE WHEN age > 0 AND age <= 14 THEN '<15' WHEN age > 14 AND age <= 24 THEN '15-24' WHEN age > 24 AND age <= 100 THEN '25+' END AS band FROM p),
levels AS (SELECT * FROM (VALUES ('<15'), ('15-24'), ('25+')) t(band))
SELECT l.band, count(b.band) AS n FROM levels l LEFT JOIN b ON b.band = l.band GROUP BY l.band
