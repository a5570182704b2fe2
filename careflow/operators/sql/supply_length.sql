-- Supply class of the last qualifying December dispensing.
SELECT id, arvgdate, CASE WHEN arvst IN (530, 531, 607) THEN '3 month' WHEN arvst IN (599, 600) THEN '6 month' ELSE 'under 3' END AS supply
FROM (
    SELECT p.regnum AS id, a.arvgetdate AS arvgdate, a.arvstatusid AS arvst,
           row_number() OVER (PARTITION BY p.regnum ORDER BY a.arvgetdate DESC, a.arvstatusid DESC NULLS FIRST) AS rn
    FROM arvpatient a JOIN patient p ON a.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND a.arvgetdate BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
      AND (a.arvstatusid IS NULL OR a.arvstatusid NOT IN (268, 302, 354, 357))
) WHERE rn = 1
