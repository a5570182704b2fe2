-- Last visit over annual-profile visits.
WITH
av AS (
    SELECT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM visit v JOIN patient p ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND v.patstatustid IS NOT NULL AND v.patstatustid <> 251
),
lv AS (
    SELECT id, last_vdate, last_status FROM (
        SELECT id, vstatus AS last_status,
               row_number() OVER (PARTITION BY id ORDER BY vdate DESC NULLS FIRST, vstatus DESC NULLS FIRST) AS rn,
               CASE WHEN count(*) OVER (PARTITION BY id) = count(vdate) OVER (PARTITION BY id)
                    THEN max(vdate) OVER (PARTITION BY id) END AS last_vdate
        FROM av) WHERE rn = 1
)
SELECT * FROM lv
