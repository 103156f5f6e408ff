WITH t AS (
  SELECT application_id, applicant_name, registry_name,
    list_filter(string_split_regex(applicant_name, '\s+'), lambda x: x <> '') AS ta,
    list_filter(string_split_regex(registry_name, '\s+'), lambda x: x <> '') AS tb
  FROM applications
)
SELECT application_id,
  CASE WHEN applicant_name IS NULL OR registry_name IS NULL THEN NULL
       WHEN list_has_all(tb, ta) OR list_has_all(ta, tb) THEN 1.0 ELSE 0.0 END AS containment
FROM t
