-- Wrong roster numbers one typing slip away from a treated patient whom the roster lacks, all pairs compared.
WITH
roster AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(trim(id), '^([+-]?[0-9]+)([.]0*)?$', 1) AS BIGINT) AS id FROM art_roster
),
dispensed AS (
    SELECT p.regnum AS id, a.arvgetdate AS day, a.arvstatusid AS status
    FROM arvpatient a JOIN patient p USING (patientid) WHERE p.regnum IS NOT NULL AND year(a.arvgetdate) = 2023
),
wrong AS (SELECT id, CAST(id AS VARCHAR) AS t FROM roster WHERE id >= 0 AND id NOT IN (SELECT id FROM dispensed)),
missing AS (
    SELECT DISTINCT id, CAST(id AS VARCHAR) AS m FROM dispensed
    WHERE month(day) = 12 AND (status IS NULL OR status NOT IN (268, 302, 354, 357)) AND id >= 0
      AND id NOT IN (SELECT id FROM roster WHERE id IS NOT NULL)
),
pairs AS (
    SELECT w.id AS roster_id, x.id AS id,
           CASE WHEN length(t) = length(m) AND hamming(t, m) = 1 THEN 'replaced'
                WHEN length(t) = length(m) - 1 AND levenshtein(t, m) = 1 THEN 'left_out'
                WHEN length(t) = length(m) + 1 AND levenshtein(t, m) = 1 THEN 'added'
                WHEN length(t) = length(m) AND hamming(t, m) = 2 AND damerau_levenshtein(t, m) = 1 THEN 'swapped' END AS slip
    FROM wrong w, missing x
)
SELECT roster_id, id, slip, count(*) OVER (PARTITION BY roster_id) AS candidates FROM pairs WHERE slip IS NOT NULL
