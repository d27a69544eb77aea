"""The catalog jobs restated as plain SQL (DuckDB dialect) over the stored tables.

Views are named after the tables (catalog_fetches, source_registry). Tests run
these next to the Spark jobs; the jobs never use them.
"""

from __future__ import annotations

_UUID = r"'(?i)/dataset/([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})'"

CATALOG_CTES = f"""
registered AS (
  SELECT key, s[1] AS portal, s[2] AS title_match, required FROM (
    SELECT key, min(row(portal, title_match)) AS s, bool_or(coalesce(required, true)) AS required
    FROM source_registry GROUP BY key)
),
docs AS (
  SELECT portal, run_date, TRY_CAST(arg_max(body, row(fetched_at, body)) AS JSON) AS doc
  FROM catalog_fetches GROUP BY portal, run_date
),
arrays AS (
  SELECT portal, run_date,
    CASE WHEN portal = 'pdc' AND json_type(doc) = 'ARRAY' THEN doc
         WHEN portal = 'dcat' AND json_type(doc, '$.dataset') = 'ARRAY' THEN json_extract(doc, '$.dataset') END AS arr
  FROM docs
),
items AS (
  SELECT portal, run_date, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || ']') AS item
  FROM (SELECT portal, run_date, arr, unnest(range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT))) AS i FROM arrays)
),
fields AS (
  SELECT portal, run_date, position,
    json_extract_string(item, '$.title') AS title,
    json_extract_string(item, '$.modified') AS modified,
    CASE WHEN json_type(item, '$.distribution') = 'ARRAY' THEN json_extract(item, '$.distribution') END AS dists
  FROM items
),
walk AS (
  SELECT *, list_transform(range(CAST(coalesce(json_array_length(dists), 0) AS BIGINT)),
      lambda k: json_extract(dists, '$[' || k || ']')) AS ds
  FROM fields
),
picked AS (
  SELECT *, list_transform(ds, lambda d: {{
      'is_obj': json_type(d) = 'OBJECT',
      'chosen': CASE WHEN json_extract(d, '$.identifier') IS NULL
                       OR json_type(json_extract(d, '$.identifier')) = 'NULL'
                       OR (json_type(json_extract(d, '$.identifier')) = 'VARCHAR'
                           AND json_extract_string(d, '$.identifier') = '')
                     THEN json_extract(d, '$."%Ref:downloadURL"')
                     ELSE json_extract(d, '$.identifier') END}}) AS picks
  FROM walk
),
catalog AS (
  SELECT portal, run_date, position, title, modified,
    CAST(CASE WHEN dists IS NOT NULL THEN json_array_length(dists) END AS INTEGER) AS n_distributions,
    CASE WHEN portal = 'pdc' THEN
      list_filter(list_transform(picks, lambda p: {{
        'stops': coalesce(p.is_obj AND p.chosen IS NOT NULL AND (json_type(p.chosen) = 'VARCHAR'
                   OR (json_type(p.chosen) = 'ARRAY' AND json_array_length(p.chosen) > 0)), false),
        'id': CASE WHEN json_type(p.chosen) = 'VARCHAR' THEN json_extract_string(p.chosen, '$')
                   ELSE json_extract_string(p.chosen, '$[0].identifier') END}}), lambda s: s.stops)[1].id
    ELSE
      list_filter(list_transform(flatten(list_transform(ds, lambda d: [
          json_extract_string(d, '$.accessURL'), json_extract_string(d, '$.downloadURL')])),
        lambda u: regexp_extract(coalesce(u, ''), {_UUID}, 1)), lambda x: x <> '')[1]
    END AS dataset_id
  FROM picked
),
registry AS (
  SELECT key, portal, title_match, coalesce(required, true) AS required FROM registered
),
matches AS (
  SELECT c.run_date, r.key, c.portal, c.position, c.title, c.modified, c.dataset_id
  FROM catalog c JOIN registry r
    ON c.portal = r.portal AND contains(lower(coalesce(c.title, '')), lower(r.title_match))
),
winners AS (
  SELECT *, dataset_id IS NOT NULL AS has_id FROM matches
  QUALIFY row_number() OVER (PARTITION BY run_date, key ORDER BY modified DESC NULLS LAST, position) = 1
),
unresolved AS (
  SELECT f.run_date, r.key, r.portal,
    CASE WHEN w.key IS NULL THEN 'no_match' ELSE 'no_id' END AS reason, r.required, r.required AS blocking
  FROM (SELECT DISTINCT portal, run_date FROM catalog_fetches) f
  JOIN registry r ON r.portal = f.portal
  LEFT JOIN winners w ON w.run_date = f.run_date AND w.key = r.key
  WHERE w.key IS NULL OR NOT w.has_id
),
resolved AS (
  SELECT run_date, key, portal, dataset_id, title AS matched_title, modified FROM winners WHERE has_id
)"""

CATALOG_SCAN_SQL = f"WITH {CATALOG_CTES} SELECT portal, run_date, position, title, modified, n_distributions FROM catalog"

DISTRIBUTION_ID_SQL = f"WITH {CATALOG_CTES} SELECT run_date, position, dataset_id FROM catalog WHERE portal = 'pdc'"

UUID_FROM_URL_SQL = f"WITH {CATALOG_CTES} SELECT run_date, position, dataset_id FROM catalog WHERE portal = 'dcat'"

TITLE_MATCH_JOIN_SQL = f"WITH {CATALOG_CTES} SELECT run_date, key, position, title, modified FROM matches"

NEWEST_MATCH_SQL = f"WITH {CATALOG_CTES} SELECT run_date, key, position, title, modified, has_id FROM winners"

UNRESOLVED_SOURCES_SQL = f"WITH {CATALOG_CTES} SELECT * FROM unresolved"

RESOLVED_SOURCES_SQL = f"WITH {CATALOG_CTES} SELECT * FROM resolved"

DISTRIBUTION_ID_HISTORY_SQL = f"""WITH {CATALOG_CTES},
marked AS (
  SELECT key, run_date, dataset_id, lag(dataset_id) OVER (PARTITION BY key ORDER BY run_date) AS previous_id
  FROM resolved
),
runs AS (
  SELECT *, previous_id IS NOT NULL AND previous_id <> dataset_id AS changed,
    sum(CASE WHEN previous_id IS NULL OR previous_id <> dataset_id THEN 1 ELSE 0 END)
      OVER (PARTITION BY key ORDER BY run_date) AS run_no
  FROM marked
)
SELECT key, run_date, dataset_id, previous_id, changed,
  CAST(row_number() OVER (PARTITION BY key, run_no ORDER BY run_date) - 1 AS BIGINT) AS runs_since_change
FROM runs"""

TITLE_SUGGESTIONS_SQL = f"""WITH {CATALOG_CTES},
wanted AS (
  SELECT u.run_date, u.key, u.portal, r.title_match FROM unresolved u JOIN registry r USING (key)
  WHERE u.reason = 'no_match'
),
titles AS (
  SELECT portal, run_date, title, min(position) AS first_pos FROM catalog WHERE title IS NOT NULL GROUP BY ALL
),
scored AS (
  SELECT w.run_date, w.key, w.title_match, t.title, t.first_pos,
    CASE WHEN greatest(length(w.title_match), length(t.title)) = 0 THEN 1.0
         ELSE 1 - levenshtein(w.title_match, t.title) / greatest(length(w.title_match), length(t.title)) END AS score
  FROM wanted w JOIN titles t ON t.portal = w.portal AND t.run_date = w.run_date
),
close AS (
  SELECT run_date, key, title, score,
    row_number() OVER (PARTITION BY run_date, key ORDER BY score DESC, title) AS rank
  FROM scored WHERE score >= 0.3
),
fallback AS (
  SELECT run_date, key, title, CAST(NULL AS DOUBLE) AS score,
    row_number() OVER (PARTITION BY run_date, key ORDER BY first_pos) AS rank
  FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM close c WHERE c.run_date = s.run_date AND c.key = s.key)
    AND contains(lower(title), lower(regexp_extract(title_match, '^\\s*(\\S+)', 1)))
)
SELECT run_date, key, CAST(rank AS INTEGER) AS rank, title, score FROM close WHERE rank <= 5
UNION ALL
SELECT run_date, key, CAST(rank AS INTEGER) AS rank, title, score FROM fallback WHERE rank <= 5"""
