-- Each label's lineage rebuilt by following parent links to a root, compared with the stored text.
WITH RECURSIVE up(id, at_id, parent, names, depth, seen, state) AS (
  SELECT id, id, parent_id, [name], 1, [id], CASE WHEN parent_id IS NULL THEN 'root' ELSE 'walking' END
  FROM label_scheme
  UNION ALL
  SELECT u.id, p.id, p.parent_id, list_prepend(p.name, u.names), u.depth + 1, list_append(u.seen, p.id),
         CASE WHEN list_contains(u.seen, p.id) THEN 'loop' WHEN p.parent_id IS NULL THEN 'root' ELSE 'walking' END
  FROM up u JOIN label_scheme p ON p.id = u.parent
  WHERE u.state = 'walking'
), done AS (
  SELECT id, array_to_string(names, ' > ') AS derived_lineage, depth FROM up WHERE state = 'root'
)
SELECT s.id, s.name, s.lineage_names, d.derived_lineage, CAST(d.depth AS INTEGER) AS depth,
       coalesce(d.derived_lineage = s.lineage_names, false) AS matches
FROM label_scheme s LEFT JOIN done d ON d.id = s.id
