-- Dispensings with a known regimen and its label; repeats kept.
SELECT p.regnum AS id, c.code AS comb, a.arvgetdate AS arvgdate, a.createdate AS arvcrdate, a.arvstatusid AS arvst,
       a.personellid AS prscode, a.arvcombinationid AS cid, a.by_effects AS rigi, a.docvisittypeid AS arvcenter
FROM arvpatient a JOIN patient p ON a.patientid = p.patientid JOIN codebook c ON c.codeid = a.arvcombinationid
