-- The enclosing statement's "valid_rows", encoded with the catalogue's vocabulary.
WITH listed AS (
    SELECT *,
           [c.prefix || '_' || c.value FOR c IN categories IF c.value IS NOT NULL] AS own,
           (SELECT coalesce(list(feature ORDER BY position), []) FROM ${category_vocabulary}) AS known
    FROM valid_rows
)
SELECT *,
       array_to_string([if(list_contains(own, name), '1', '0') FOR name IN known], '') AS indicators,
       len([name FOR name IN own IF NOT list_contains(known, name)])::INTEGER AS n_unseen
FROM listed
