-- Posted fields (distinct rows, shadow fields left out) that no form definition knows.
WITH s AS (SELECT DISTINCT * FROM form_submissions WHERE NOT suffix(field, '-polyfill-field'))
SELECT form_id, field, count(*) AS rows, count(DISTINCT submission_id) AS submissions
FROM s
WHERE NOT EXISTS (SELECT 1 FROM form_fields f WHERE f.form_id = s.form_id AND f.field = s.field)
GROUP BY form_id, field
