-- First annual-profile visit; lowest status wins a tie.
WITH
av AS (
    SELECT p.regnum AS id, v.visitdate AS vdate, v.patstatustid AS vstatus
    FROM visit v JOIN patient p ON v.patientid = p.patientid
    WHERE p.regnum IS NOT NULL AND v.patstatustid IS NOT NULL AND v.patstatustid <> 251
)
SELECT id, vdate AS first_vdate, vstatus AS first_status FROM (
    SELECT id, vdate, vstatus, row_number() OVER (PARTITION BY id ORDER BY vdate ASC NULLS LAST, vstatus ASC) AS rn
    FROM av) WHERE rn = 1
