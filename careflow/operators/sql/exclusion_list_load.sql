-- Distinct non-NULL exclusion ids.
SELECT DISTINCT id FROM anonymous_ids WHERE id IS NOT NULL
