-- Viral loads typed as text only.
WITH t AS (
    SELECT DISTINCT p.regnum AS id, s.startdate AS labdate, s.result AS rslttxt, lower(regexp_replace(s.result, '^\s+|\s+$', '', 'g')) AS x
    FROM visitstandard s JOIN visit v USING (visitid) JOIN patient p ON p.patientid = v.patientid JOIN investigation i ON i.investigationid = s.investigationid
    WHERE s.investigationid = 151 AND p.regnum IS NOT NULL AND s.result_num IS NULL AND s.result IS NOT NULL
),
r AS (
    SELECT id, labdate, rslttxt, CASE WHEN regexp_full_match(x, '\d+(\.\d+)?(e[+-]?\d+)?') THEN 'number' WHEN regexp_matches(x, '^<\s*\d') THEN 'below'
                WHEN x IN ('tnd', 'not detected', 'не обнаружено') THEN 'not_detected' ELSE 'unread' END AS reading,
           TRY_CAST(regexp_extract(x, '^<?\s*(\d+(\.\d+)?(e[+-]?\d+)?)', 1) AS DOUBLE) AS v
    FROM t
),
w AS (SELECT id, labdate, rslttxt, reading, CASE reading WHEN 'unread' THEN NULL WHEN 'not_detected' THEN 0 ELSE v END AS value FROM r)
SELECT *, CASE WHEN value < 1000 OR (reading = 'below' AND value = 1000) THEN 'Und1000' WHEN reading = 'number' AND value >= 1000 THEN 'NonUndVL' END AS und1000 FROM w
