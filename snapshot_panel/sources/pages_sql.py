"""The page jobs restated as plain SQL (DuckDB dialect) over the stored pages.

The view ``api_pages`` holds the stored responses. Tests run these next to
the Spark jobs; the jobs never use them.
"""

from __future__ import annotations


def _snake(x: str) -> str:
    t = f"regexp_replace({x}, '[^\\p{{L}}\\p{{N}}_\\s]', ' ', 'g')"
    t = f"regexp_replace({t}, '^\\s+|\\s+$', '', 'g')"
    t = f"regexp_replace({t}, '\\s+', '_', 'g')"
    return f"lower(regexp_replace({t}, '_+', '_', 'g'))"


_RECORDS = """CASE WHEN portal = 'pdc' THEN
      CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results') END
    ELSE CASE WHEN json_type(doc) = 'ARRAY' THEN doc
              WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data') END END"""

PAGE_CTES = f"""
good AS (
  SELECT *, {_RECORDS} AS recs FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM api_pages WHERE http_status = 200)
),
latest AS (
  SELECT source_key, run_date, request_key, page_offset, page_limit, dataset_id, recs,
    count(*) OVER (PARTITION BY source_key, run_date, request_key, page_offset) AS copies
  FROM good
  QUALIFY row_number() OVER (PARTITION BY source_key, run_date, request_key, page_offset ORDER BY fetched_at DESC) = 1
),
meta AS (
  SELECT *, CASE WHEN recs IS NOT NULL THEN json_array_length(recs) END AS n FROM latest
),
first_pass AS (
  SELECT source_key, run_date, request_key, max(page_limit) AS lim,
    min(CASE WHEN n < page_limit THEN page_offset END) AS short_at,
    count(*) AS pages, sum(copies) - count(*) AS repeated_rows, max(dataset_id) AS dataset_id
  FROM meta GROUP BY ALL
),
second_pass AS (
  SELECT m.source_key, m.run_date, m.request_key,
    count(*) FILTER (WHERE (f.short_at IS NULL OR m.page_offset <= f.short_at) AND m.n IS NULL) AS bad_pages,
    count(*) FILTER (WHERE (f.short_at IS NULL OR m.page_offset <= f.short_at)
                     AND m.page_offset % f.lim = 0 AND m.page_offset >= 0) AS aligned,
    max(CASE WHEN f.short_at IS NULL OR m.page_offset <= f.short_at THEN m.page_offset END) AS last_offset,
    sum(CASE WHEN f.short_at IS NULL OR m.page_offset <= f.short_at THEN m.n END) AS n_records,
    count(*) FILTER (WHERE f.short_at IS NOT NULL AND m.page_offset > f.short_at) AS ignored_pages
  FROM meta m JOIN first_pass f USING (source_key, run_date, request_key) GROUP BY ALL
),
verdicts AS (
  SELECT f.*, s.n_records, s.ignored_pages,
    CASE WHEN s.bad_pages > 0 THEN 'unparsable'
         WHEN s.aligned <> coalesce(f.short_at, s.last_offset) / f.lim + 1 THEN 'gap'
         WHEN f.short_at IS NULL THEN 'no_end'
         ELSE 'ok' END AS status
  FROM first_pass f JOIN second_pass s USING (source_key, run_date, request_key)
),
errors AS (
  SELECT source_key, run_date, request_key, count(*) AS error_rows FROM api_pages WHERE http_status <> 200 GROUP BY ALL
),
audit AS (
  SELECT a.source_key, a.run_date, a.request_key, coalesce(v.pages, 0) AS pages,
    coalesce(e.error_rows, 0) AS error_rows, coalesce(v.repeated_rows, 0) AS repeated_rows,
    coalesce(v.status, 'gap') AS status,
    CAST(CASE WHEN v.status = 'ok' THEN v.n_records END AS BIGINT) AS records,
    coalesce(v.ignored_pages, 0) AS ignored_pages
  FROM (SELECT DISTINCT source_key, run_date, request_key FROM api_pages) a
  LEFT JOIN verdicts v USING (source_key, run_date, request_key)
  LEFT JOIN errors e USING (source_key, run_date, request_key)
),
record_rows AS (
  SELECT source_key, run_date, json_extract(recs, '$[' || i || ']') AS rec
  FROM (SELECT source_key, run_date, recs,
          unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i FROM good WHERE recs IS NOT NULL)
),
headers AS (
  SELECT DISTINCT source_key, run_date, unnest(json_keys(rec)) AS raw_header
  FROM record_rows WHERE json_type(rec) = 'OBJECT'
),
collisions AS (
  SELECT source_key, run_date, {_snake('raw_header')} AS column_name, list_sort(list(raw_header)) AS raw_headers
  FROM headers GROUP BY ALL HAVING count(*) >= 2
)"""

PAGE_VALIDATION_SQL = f"WITH {PAGE_CTES} SELECT * FROM audit"

HEADER_COLLISIONS_SQL = f"WITH {PAGE_CTES} SELECT * FROM collisions"

SNAKE_CASE_SQL = f"""WITH {PAGE_CTES}
SELECT raw_header, {_snake('raw_header')} AS column_name FROM (SELECT DISTINCT raw_header FROM headers)"""

INGEST_BODY = f"""
usable AS (
  SELECT m.source_key, m.run_date, m.request_key, m.page_offset, v.dataset_id, m.recs
  FROM meta m JOIN verdicts v USING (source_key, run_date, request_key)
  WHERE v.status = 'ok' AND m.page_offset <= v.short_at
    AND NOT EXISTS (SELECT 1 FROM collisions c WHERE c.source_key = m.source_key AND c.run_date = m.run_date)
),
exploded AS (
  SELECT source_key, run_date, request_key, dataset_id, page_offset + i AS row_ordinal,
    json_extract(recs, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i FROM usable)
),
ingested AS (
SELECT source_key, run_date AS snapshot_date, dataset_id AS source_dataset_id, request_key,
  CAST(row_ordinal AS BIGINT) AS row_ordinal,
  CASE WHEN json_type(rec) = 'OBJECT' THEN map_from_entries(list_transform(json_keys(rec), lambda k: {{
    'key': {_snake('k')},
    'value': CASE json_type(json_extract(rec, '$."' || k || '"'))
               WHEN 'VARCHAR' THEN json_extract_string(rec, '$."' || k || '"')
               WHEN 'NULL' THEN NULL
               ELSE CAST(json_extract(rec, '$."' || k || '"') AS VARCHAR) END}})) END AS record
FROM exploded
)"""

INGESTED_RECORDS_SQL = f"WITH {PAGE_CTES},{INGEST_BODY} SELECT * FROM ingested"

SNAPSHOT_UPSERT_SQL = f"""WITH {PAGE_CTES},{INGEST_BODY},
new_counts AS (
  SELECT source_key, snapshot_date, count(*) AS records FROM ingested
  WHERE source_key IN ('hha_quality', 'hha_owners', 'hha_enrollments') GROUP BY ALL
),
landed AS (
  SELECT 'hha_quality' AS source_key, snapshot_date, row_ordinal FROM quality_history
  UNION SELECT 'hha_owners', snapshot_date, row_ordinal FROM owner_history
  UNION SELECT 'hha_enrollments', snapshot_date, row_ordinal FROM enrollment_history
),
old_counts AS (SELECT source_key, snapshot_date, count(*) AS records FROM landed GROUP BY ALL)
SELECT source_key, snapshot_date, records, true AS from_new_pull FROM new_counts
UNION ALL
SELECT o.source_key, o.snapshot_date, o.records, false FROM old_counts o
WHERE NOT EXISTS (SELECT 1 FROM new_counts n WHERE n.source_key = o.source_key AND n.snapshot_date = o.snapshot_date)"""
