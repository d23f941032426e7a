"""Reference SQL for the lookup queries, for checking the Spark plans.

Each constant is a standalone DuckDB query over the input tables registered
as views under their own names (``runs``, ``var_defs``, ``offer_content``,
...).  The SQL states what a query returns in the plainest way, without the
Spark plan's structure: window functions instead of ``max_by``, content
unpivoted to text instead of per-shape projections.  The tests compare
each query with its constant.
"""

from __future__ import annotations

CONTENT_TABLE_LIST = "'offer_content', 'hotel_content', 'segment_content', 'config_loyalty'"

_SNAPSHOT_BY_FLAG = """
snap AS (
  SELECT d.* FROM var_defs d JOIN runs r USING (run_id) WHERE r.snapshot_flag IS DISTINCT FROM '1'
  UNION ALL
  SELECT d.* FROM var_defs_backup d JOIN runs r USING (run_id) WHERE r.snapshot_flag = '1'
)"""


def _snapshot_forced(table: str) -> str:
    return f"""
snap AS (SELECT d.* FROM {table} d WHERE d.run_id IN (SELECT run_id FROM runs))"""


# Specs, problems and statuses; the first CTE is the snapshot.
_SPEC_CTES = """,
market AS (
  SELECT r.run_id, m.tpid, m.eapid FROM runs r LEFT JOIN (
    SELECT run_id, tpid, eapid FROM snap WHERE tpid IS NOT NULL AND eapid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY row_ord) = 1) m USING (run_id)
),
sourced AS (
  SELECT run_id, module_id, var_position, var_source, var_structure, row_ord FROM snap WHERE var_source IS NOT NULL
),
ddefs AS (
  SELECT run_id, module_id, var_position, var_source, var_structure, max(row_ord) AS def_ord
  FROM sourced GROUP BY run_id, module_id, var_position, var_source, var_structure
),
seg AS (
  SELECT *, CASE WHEN strpos(var_source, '|') > 0 THEN split_part(var_source, '|', 2) END AS segment,
         list_transform(list_filter(regexp_extract_all(var_structure, '(?s)%%(.*?)%%', 1),
                                    lambda p: split_part(p, '.', 1) <> 'traveler'),
                        lambda p: CASE WHEN strpos(p, '.') > 0 THEN split_part(p, '.', 2) END) AS raw_values
  FROM ddefs
),
parsed0 AS (
  SELECT run_id, module_id, var_position, var_source, var_structure, def_ord,
         split_part(split_part(segment, ';', 1), '.', 1) AS table_name,
         CASE WHEN segment IS NOT NULL THEN
           list_transform(string_split(segment, ';'), lambda e: CASE WHEN strpos(e, '.') > 0 THEN split_part(e, '.', 2) END)
         END AS key_cols,
         CASE WHEN raw_values IS NOT NULL THEN
           list_sort(list_distinct(raw_values))
           || CASE WHEN len(list_filter(raw_values, lambda e: e IS NULL)) > 0 THEN [NULL::VARCHAR] ELSE [] END
         END AS value_cols
  FROM seg
),
parsed AS (
  SELECT *,
    CASE WHEN var_structure IS NULL THEN 'null_template'
         WHEN len(list_filter(key_cols, lambda e: e IS NULL)) > 0 THEN 'bad_key'
         WHEN len(list_filter(value_cols, lambda e: e IS NULL)) > 0 THEN 'bad_placeholder'
         WHEN len(key_cols) > 0 AND len(list_filter(key_cols, lambda e: e = '')) = len(key_cols) THEN 'no_usable_key'
    END AS reason,
    coalesce(table_name IS NOT NULL
      AND array_to_string(list_filter(key_cols, lambda e: e IS NOT NULL), '##') <> ''
      AND array_to_string(list_filter(value_cols, lambda e: e IS NOT NULL), '##') <> '', false) AS usable
  FROM parsed0
),
dspecs AS (
  SELECT run_id, module_id, var_position, table_name, key_cols, value_cols, max(def_ord) AS spec_ord
  FROM parsed WHERE usable AND reason IS NULL
  GROUP BY run_id, module_id, var_position, table_name, key_cols, value_cols
),
slotted AS (
  SELECT *, coalesce(CAST(module_id AS VARCHAR), 'None') || table_name || coalesce(array_to_string(key_cols, ''), '')
            || coalesce(CAST(var_position AS VARCHAR), 'None') AS slot_id
  FROM dspecs
),
winners AS (
  SELECT * FROM slotted QUALIFY row_number() OVER (PARTITION BY run_id, slot_id ORDER BY spec_ord DESC) = 1
),
reg AS (
  SELECT table_name, server_name FROM content_registry
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_ord DESC) = 1
),
inv AS (
  SELECT table_name, lower(column_name) AS column_name FROM information_schema.columns
  WHERE table_name IN (""" + CONTENT_TABLE_LIST + """)
),
tprob AS (
  SELECT s.run_id, s.module_id, s.var_position, s.table_name, s.key_cols, s.value_cols,
    CASE WHEN s.table_name <> 'config_loyalty' AND NOT EXISTS (SELECT 1 FROM reg WHERE reg.table_name = s.table_name)
           THEN 'unregistered'
         WHEN s.table_name NOT IN (""" + CONTENT_TABLE_LIST + """) THEN 'undelivered' END AS problem
  FROM dspecs s
),
wanted AS (
  SELECT DISTINCT run_id, module_id, var_position, table_name, key_cols, value_cols, unnest(
    list_concat(list_filter(key_cols, lambda k: k <> ''), value_cols)) AS column_name
  FROM tprob WHERE problem IS NULL
),
missing AS (
  SELECT run_id, module_id, var_position, table_name, key_cols, value_cols, problem, NULL::VARCHAR AS column_name
  FROM tprob WHERE problem IS NOT NULL
  UNION ALL
  SELECT w.run_id, w.module_id, w.var_position, w.table_name, w.key_cols, w.value_cols, 'missing_column', w.column_name
  FROM wanted w
  WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.table_name = w.table_name AND inv.column_name = lower(w.column_name))
),
canon AS (
  SELECT run_id,
         CASE WHEN strpos(locale_name, '_') > 0 THEN upper(split_part(locale_name, '_', 2)) END AS country,
         CASE WHEN strpos(locale_name, '_') > 0
              THEN split_part(locale_name, '_', 1) || '_' || upper(split_part(locale_name, '_', 2)) END AS locale
  FROM runs
),
ident AS (
  SELECT r.run_id,
    CASE WHEN r.job_type IS NULL OR r.job_type NOT IN ('prod', 'test') THEN 'bad_job_type'
         WHEN r.job_type = 'test' AND (r.test_type IS NULL OR r.test_type NOT IN ('MANUAL', 'BACKUP', 'AUTOTEST'))
           THEN 'bad_test_type'
         WHEN r.job_type = 'test' AND (r.run_date IS NULL OR NOT regexp_full_match(r.run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       OR try_strptime(r.run_date, '%Y-%m-%d') IS NULL) THEN 'bad_run_date'
         WHEN c.locale IS NULL THEN 'bad_locale'
    END AS reason
  FROM runs r JOIN canon c USING (run_id)
),
proc AS (
  SELECT r.run_id, p.id AS process_id, p.process_name
  FROM runs r JOIN canon c USING (run_id)
  LEFT JOIN (SELECT * FROM process_config) p ON p.locale = c.locale AND p.brand = r.brand
  QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY p.id) = 1
),
status AS (
  SELECT r.run_id, m.tpid, m.eapid,
    m.tpid IS NOT NULL AND m.eapid IS NOT NULL AS has_market,
    EXISTS (SELECT 1 FROM parsed p WHERE p.run_id = r.run_id AND p.reason IS NOT NULL) AS has_malformed,
    EXISTS (SELECT 1 FROM missing x WHERE x.run_id = r.run_id) AS has_unserved,
    i.reason AS identity_reason, pr.process_id
  FROM runs r JOIN market m USING (run_id) JOIN ident i USING (run_id) JOIN proc pr USING (run_id)
),
run_state AS (
  SELECT *,
    CASE WHEN identity_reason IS NOT NULL THEN 'invalid_identity'
         WHEN process_id IS NULL THEN 'no_process'
         WHEN NOT has_market THEN 'no_market'
         WHEN has_malformed THEN 'malformed'
         WHEN has_unserved THEN 'unserved'
         ELSE 'ok' END AS status,
    has_market AND NOT has_malformed AND NOT has_unserved AS buildable
  FROM status
)"""

# Content as text, one row per (table, row, lower-case column), copies merged.
_CONTENT_CTES = """,
c_offer AS (SELECT 'offer_content' AS t_name, row_ord AS r_ord, tpid AS m_tpid, eapid AS m_eapid,
                   COLUMNS(*)::VARCHAR FROM offer_content),
c_hotel AS (SELECT 'hotel_content' AS t_name, row_ord AS r_ord, tpid AS m_tpid, eapid AS m_eapid,
                   COLUMNS(*)::VARCHAR FROM hotel_content),
c_segment AS (SELECT 'segment_content' AS t_name, row_ord AS r_ord, tpid AS m_tpid, eapid AS m_eapid,
                     COLUMNS(*)::VARCHAR FROM segment_content),
c_loyalty AS (SELECT 'config_loyalty' AS t_name, row_ord AS r_ord, tpid AS m_tpid, eapid AS m_eapid,
                     COLUMNS(*)::VARCHAR FROM config_loyalty),
long AS (
  SELECT DISTINCT t_name, r_ord, m_tpid, m_eapid, lower(col) AS col,
         CASE WHEN lower(col) = 'locale' THEN lower(val) ELSE val END AS val
  FROM (
    SELECT * FROM c_offer UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (t_name, r_ord, m_tpid, m_eapid))))
    UNION ALL
    SELECT * FROM c_hotel UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (t_name, r_ord, m_tpid, m_eapid))))
    UNION ALL
    SELECT * FROM c_segment UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (t_name, r_ord, m_tpid, m_eapid))))
    UNION ALL
    SELECT * FROM c_loyalty UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (t_name, r_ord, m_tpid, m_eapid))))
  )
),
content_rows AS (SELECT DISTINCT t_name, r_ord, m_tpid, m_eapid FROM long)"""

# Shapes of the servable winning specs of runs with a market, with their keys per content row.
_NEED_CTES = """,
bad_specs AS (SELECT DISTINCT run_id, module_id, var_position, table_name, key_cols, value_cols FROM missing),
needs AS (
  SELECT w.run_id, w.slot_id, w.table_name, w.key_cols, rs.tpid, rs.eapid, rs.buildable, rs.status,
         unnest(w.value_cols) AS column_name
  FROM winners w JOIN run_state rs USING (run_id)
  WHERE rs.has_market AND NOT EXISTS (
    SELECT 1 FROM bad_specs b WHERE b.run_id = w.run_id AND b.module_id = w.module_id
      AND b.var_position = w.var_position AND b.table_name = w.table_name
      AND b.key_cols = w.key_cols AND b.value_cols = w.value_cols)
),
shapes AS (SELECT DISTINCT table_name, key_cols, tpid, eapid FROM needs),
shape_keys AS (
  SELECT table_name, key_cols, tpid, eapid, k, pos
  FROM (SELECT *, unnest(key_cols) AS k, generate_subscripts(key_cols, 1) AS pos FROM shapes)
  WHERE k <> ''
),
keyed AS (
  SELECT sk.table_name, sk.key_cols, sk.tpid, sk.eapid, cr.r_ord,
         CASE WHEN count(l.val) = count(*) THEN string_agg(l.val, '' ORDER BY sk.pos) END AS lookup_key
  FROM shape_keys sk
  JOIN content_rows cr ON cr.t_name = sk.table_name AND cr.m_tpid = sk.tpid AND cr.m_eapid = sk.eapid
  LEFT JOIN long l ON l.t_name = cr.t_name AND l.r_ord = cr.r_ord AND l.col = lower(sk.k)
  GROUP BY sk.table_name, sk.key_cols, sk.tpid, sk.eapid, cr.r_ord
)"""

_ENTRIES = """,
winning AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY table_name, key_cols, tpid, eapid, lookup_key ORDER BY r_ord DESC) = 1
),
entries AS (
  SELECT n.run_id, n.slot_id, n.column_name, w.lookup_key, l.val AS value, n.buildable, n.status
  FROM needs n
  JOIN winning w ON w.table_name = n.table_name AND w.key_cols = n.key_cols AND w.tpid = n.tpid AND w.eapid = n.eapid
  JOIN long l ON l.t_name = n.table_name AND l.r_ord = w.r_ord AND l.col = lower(n.column_name)
)"""

SPEC_CHAIN = "WITH" + _SNAPSHOT_BY_FLAG + _SPEC_CTES
LOOKUP_CHAIN = SPEC_CHAIN + _CONTENT_CTES + _NEED_CTES + _ENTRIES

BUILD_LOOKUP_SQL = LOOKUP_CHAIN + """
SELECT run_id, slot_id, column_name, lookup_key, value FROM entries WHERE buildable"""

ATTACH_CONTENT_SQL = LOOKUP_CHAIN + """
SELECT run_id, slot_id, column_name, lookup_key, value FROM entries"""

SUCCESSFUL_LOOKUP_SQL = LOOKUP_CHAIN + """
SELECT run_id, slot_id, column_name, lookup_key, value FROM entries WHERE status = 'ok'"""

MARKET_SHAPE_LOOKUP_SQL = LOOKUP_CHAIN + """
SELECT DISTINCT n.tpid, n.eapid, n.table_name, n.key_cols, n.column_name, w.lookup_key, l.val AS value
FROM needs n
JOIN winning w ON w.table_name = n.table_name AND w.key_cols = n.key_cols AND w.tpid = n.tpid AND w.eapid = n.eapid
JOIN long l ON l.t_name = n.table_name AND l.r_ord = w.r_ord AND l.col = lower(n.column_name)"""

PROJECT_CONTENT_SQL = LOOKUP_CHAIN + """
SELECT n.run_id, n.slot_id, k.r_ord AS row_ord, n.column_name, k.lookup_key, l.val AS value
FROM needs n
JOIN keyed k ON k.table_name = n.table_name AND k.key_cols = n.key_cols AND k.tpid = n.tpid AND k.eapid = n.eapid
JOIN long l ON l.t_name = n.table_name AND l.r_ord = k.r_ord AND l.col = lower(n.column_name)
JOIN (SELECT t_name, r_ord, count(*) AS copies FROM (SELECT t_name, row_ord AS r_ord FROM (
        SELECT 'offer_content' AS t_name, row_ord FROM offer_content UNION ALL
        SELECT 'hotel_content', row_ord FROM hotel_content UNION ALL
        SELECT 'segment_content', row_ord FROM segment_content UNION ALL
        SELECT 'config_loyalty', row_ord FROM config_loyalty)) GROUP BY ALL) cp
  ON cp.t_name = n.table_name AND cp.r_ord = k.r_ord,
  range(cp.copies)"""

SOURCE_TABLE_SQL = """
SELECT DISTINCT var_source,
       split_part(split_part(CASE WHEN strpos(var_source, '|') > 0 THEN split_part(var_source, '|', 2) END, ';', 1),
                  '.', 1) AS table_name
FROM (SELECT var_source FROM var_defs UNION ALL SELECT var_source FROM var_defs_backup)
WHERE var_source IS NOT NULL"""

SOURCE_KEYS_SQL = """
SELECT DISTINCT var_source,
  CASE WHEN strpos(var_source, '|') > 0 THEN
    list_transform(string_split(split_part(var_source, '|', 2), ';'),
                   lambda e: CASE WHEN strpos(e, '.') > 0 THEN split_part(e, '.', 2) END)
  END AS key_cols
FROM (SELECT var_source FROM var_defs UNION ALL SELECT var_source FROM var_defs_backup)
WHERE var_source IS NOT NULL"""

TEMPLATE_COLUMNS_SQL = """
WITH t AS (
  SELECT DISTINCT var_structure FROM (SELECT var_structure FROM var_defs UNION ALL SELECT var_structure FROM var_defs_backup)
), r AS (
  SELECT var_structure,
         list_transform(list_filter(regexp_extract_all(var_structure, '(?s)%%(.*?)%%', 1),
                                    lambda p: split_part(p, '.', 1) <> 'traveler'),
                        lambda p: CASE WHEN strpos(p, '.') > 0 THEN split_part(p, '.', 2) END) AS raw_values
  FROM t
)
SELECT var_structure,
  CASE WHEN raw_values IS NOT NULL THEN
    list_sort(list_distinct(raw_values))
    || CASE WHEN len(list_filter(raw_values, lambda e: e IS NULL)) > 0 THEN [NULL::VARCHAR] ELSE [] END
  END AS value_cols
FROM r"""

SELECT_SNAPSHOT_SQL = "WITH" + _SNAPSHOT_BY_FLAG + "\nSELECT * FROM snap"

SOURCED_DEFINITIONS_SQL = SPEC_CHAIN + "\nSELECT * FROM sourced"

DISTINCT_DEFINITIONS_SQL = SPEC_CHAIN + "\nSELECT * FROM ddefs"

PARSE_DEFINITIONS_SQL = SPEC_CHAIN + """
SELECT run_id, module_id, var_position, var_source, var_structure, table_name, key_cols, value_cols, def_ord
FROM parsed WHERE usable"""

MALFORMED_DEFINITIONS_SQL = SPEC_CHAIN + """
SELECT run_id, module_id, var_position, var_source, var_structure, reason FROM parsed WHERE reason IS NOT NULL"""

DISTINCT_SPECS_SQL = SPEC_CHAIN + "\nSELECT * FROM dspecs"

COMPILE_SPECS_SQL = SPEC_CHAIN + "\nSELECT *, table_name = 'config_loyalty' AS is_override FROM dspecs"

SLOT_ID_SQL = SPEC_CHAIN + """
SELECT run_id, module_id, var_position, table_name, key_cols, value_cols, slot_id FROM slotted"""

LAST_SPEC_PER_SLOT_SQL = SPEC_CHAIN + """
SELECT run_id, slot_id, module_id, var_position, table_name, key_cols, value_cols, spec_ord FROM winners"""

OVERWRITTEN_SPECS_SQL = SPEC_CHAIN + """
SELECT s.run_id, s.slot_id, s.module_id, s.var_position, s.table_name, s.key_cols, s.value_cols,
       w.spec_ord AS winner_spec_ord,
       list_sort(list_filter(s.value_cols, lambda c: NOT list_contains(w.value_cols, c))) AS lost_cols
FROM slotted s JOIN winners w USING (run_id, slot_id)
WHERE NOT (s.module_id = w.module_id AND s.var_position = w.var_position AND s.table_name = w.table_name
           AND s.key_cols = w.key_cols AND s.value_cols = w.value_cols)"""

REQUIRED_TABLES_SQL = SPEC_CHAIN + "\nSELECT DISTINCT run_id, table_name FROM dspecs"

CLASSIFY_TABLES_SQL = SPEC_CHAIN + """
SELECT DISTINCT run_id, table_name, CASE WHEN table_name = 'config_loyalty' THEN 'override' ELSE 'content' END AS kind
FROM dspecs"""

ROUTE_TABLES_SQL = SPEC_CHAIN + """
SELECT t.table_name,
  CASE WHEN NOT EXISTS (SELECT 1 FROM reg WHERE reg.table_name = t.table_name) THEN 'unregistered'
       WHEN (SELECT server_name FROM reg WHERE reg.table_name = t.table_name) = 'LINKED' THEN 'linked'
       ELSE 'main' END AS source
FROM (SELECT DISTINCT table_name FROM dspecs WHERE table_name <> 'config_loyalty') t"""

MISSING_DEPENDENCIES_SQL = SPEC_CHAIN + "\nSELECT DISTINCT * FROM missing"

RESOLVE_MARKET_SQL = SPEC_CHAIN + "\nSELECT * FROM market"

LOOKUP_SUMMARY_SQL = SPEC_CHAIN + """,
failed AS (
  SELECT run_id, count(*) AS failed_specs, array_to_string(list_sort(list(table_name)), '#') AS failed_tables
  FROM (SELECT DISTINCT run_id, module_id, var_position, table_name, key_cols, value_cols FROM missing)
  GROUP BY run_id
)
SELECT rs.run_id, rs.status,
       coalesce((SELECT count(DISTINCT slot_id) FROM slotted s WHERE s.run_id = rs.run_id), 0) AS slots,
       coalesce(f.failed_specs, 0) AS failed_specs, f.failed_tables
FROM run_state rs LEFT JOIN failed f USING (run_id)"""

FAILING_TABLES_REPORT_SQL = SPEC_CHAIN + """
SELECT table_name, problem, column_name, count(DISTINCT run_id) AS runs,
       count(DISTINCT (run_id, module_id, var_position, table_name, key_cols, value_cols)) AS specs
FROM missing GROUP BY table_name, problem, column_name"""

CANONICAL_LOCALE_SQL = SPEC_CHAIN + "\nSELECT * FROM canon"

RUN_IDENTITY_CHECK_SQL = SPEC_CHAIN + "\nSELECT run_id, reason IS NULL AS valid, reason FROM ident"

RESOLVE_PROCESS_SQL = SPEC_CHAIN + "\nSELECT * FROM proc"

ROUTE_AUDIT_SQL = """
SELECT run_id, family AS log_family,
  CASE WHEN family = 'live_test' THEN 'Live Test Sends completed' ELSE 'Campaign Suppression process completed' END
    AS success_status,
  CASE WHEN family = 'live_test' THEN 'Live Test Sends failed' ELSE 'Campaign Suppression process failed' END
    AS failure_status
FROM (SELECT run_id, CASE WHEN job_type = 'prod' THEN 'production'
                          WHEN test_type IS NOT DISTINCT FROM 'BACKUP' THEN 'backup'
                          ELSE 'live_test' END AS family FROM runs)"""

FORMAT_LOCAL_DATE_SQL = """
SELECT run_id, strftime(timezone('America/Los_Angeles', started_utc), '%Y-%m-%d') AS local_date FROM runs"""

LAUNCH_DATE_SQL = """
SELECT run_id,
  CASE WHEN job_type = 'prod' THEN CAST(timezone('America/Los_Angeles', started_utc) AS DATE)
       WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE)
  END AS launch_date
FROM runs"""

WRITE_RUN_PARTITIONED_SQL = SPEC_CHAIN + """
SELECT r.run_id, r.env_type, r.job_type, CASE WHEN r.job_type = 'prod' THEN NULL ELSE r.test_type END AS test_type,
  CASE WHEN r.job_type = 'prod' THEN CAST(timezone('America/Los_Angeles', r.started_utc) AS DATE)
       ELSE CAST(try_strptime(r.run_date, '%Y-%m-%d') AS DATE) END AS launch_date,
  r.locale_name, r.cpgn_type
FROM runs r JOIN ident i USING (run_id) WHERE i.reason IS NULL"""

UTC_TO_ZONE_SQL = """
SELECT DISTINCT event_id, start_utc,
       timezone('America/Los_Angeles', start_utc) AS pacific_start,
       timezone('Asia/Kolkata', start_utc) AS india_start
FROM step_events"""

LOWER_LOCALE_SQL = """
SELECT DISTINCT locale, lower(locale) AS locale_lower FROM (
  SELECT locale FROM offer_content UNION ALL SELECT locale FROM hotel_content
  UNION ALL SELECT locale FROM segment_content UNION ALL SELECT locale FROM config_loyalty)"""

FILTER_MARKET_SQL = SPEC_CHAIN + """
SELECT m.tpid, m.eapid, c.table_name, c.row_ord
FROM (SELECT DISTINCT tpid, eapid FROM market WHERE tpid IS NOT NULL AND eapid IS NOT NULL) m
JOIN (SELECT 'offer_content' AS table_name, tpid, eapid, row_ord FROM offer_content UNION ALL
      SELECT 'hotel_content', tpid, eapid, row_ord FROM hotel_content UNION ALL
      SELECT 'segment_content', tpid, eapid, row_ord FROM segment_content UNION ALL
      SELECT 'config_loyalty', tpid, eapid, row_ord FROM config_loyalty) c
  ON c.tpid = m.tpid AND c.eapid = m.eapid"""

FIRST_VALUE_SQL = "SELECT process_name AS value FROM process_config ORDER BY id LIMIT 1"

PARQUET_SCAN_SQL = "SELECT * FROM var_defs"

JDBC_SCAN_TABLE_SQL = "SELECT * FROM hotel_content"

JDBC_SCAN_LINKED_SQL = "SELECT * FROM offer_content"

JDBC_SCAN_QUERY_SQL = "SELECT table_name, server_name FROM content_registry"

EXPAND_AUDIT_SQL = """
WITH ev AS (SELECT * FROM step_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
fam AS (
  SELECT run_id, started_utc,
    CASE WHEN job_type = 'prod' THEN 'production' WHEN test_type IS NOT DISTINCT FROM 'BACKUP' THEN 'backup'
         ELSE 'live_test' END AS log_family
  FROM runs
),
x AS (
  SELECT e.*, f.log_family, f.started_utc,
    CASE WHEN f.log_family = 'live_test' THEN 'Live Test Sends failed'
         WHEN f.log_family IS NOT NULL THEN 'Campaign Suppression process failed' END AS failure_status
  FROM ev e LEFT JOIN fam f USING (run_id)
)
SELECT event_id, 'step' AS row_kind, log_family, 'detail' AS log_kind, step AS status, is_complete, error_message,
       row_count, start_utc, end_utc FROM x
UNION ALL
SELECT event_id, 'job_error_detail', log_family, 'detail', failure_status, 0, 'Error', 0, started_utc, end_utc
FROM x WHERE is_complete = 0
UNION ALL
SELECT event_id, 'job_error_central', log_family, 'central', failure_status, 0, 'Error', 0, started_utc, end_utc
FROM x WHERE is_complete = 0"""

SNAPSHOT_SPEC_DIFF_SQL = (
    "WITH live_chain AS (" + ("WITH" + _snapshot_forced("var_defs") + _SPEC_CTES + "\nSELECT * FROM dspecs")
    + "),\nbackup_chain AS (" + ("WITH" + _snapshot_forced("var_defs_backup") + _SPEC_CTES + "\nSELECT * FROM dspecs")
    + """)
SELECT run_id, module_id, var_position, table_name, key_cols, value_cols, 'live' AS side FROM (
  SELECT run_id, module_id, var_position, table_name, key_cols, value_cols FROM live_chain
  EXCEPT SELECT run_id, module_id, var_position, table_name, key_cols, value_cols FROM backup_chain)
UNION ALL
SELECT run_id, module_id, var_position, table_name, key_cols, value_cols, 'backup' FROM (
  SELECT run_id, module_id, var_position, table_name, key_cols, value_cols FROM backup_chain
  EXCEPT SELECT run_id, module_id, var_position, table_name, key_cols, value_cols FROM live_chain)""")

SNAPSHOT_LOOKUP_DIFF_SQL = (
    "WITH live_lookup AS (" + ("WITH" + _snapshot_forced("var_defs") + _SPEC_CTES + _CONTENT_CTES + _NEED_CTES
                                + _ENTRIES + "\nSELECT * FROM entries WHERE buildable")
    + "),\nbackup_lookup AS (" + ("WITH" + _snapshot_forced("var_defs_backup") + _SPEC_CTES + _CONTENT_CTES
                                  + _NEED_CTES + _ENTRIES + "\nSELECT * FROM entries WHERE buildable")
    + """)
SELECT coalesce(l.run_id, b.run_id) AS run_id, coalesce(l.slot_id, b.slot_id) AS slot_id,
       coalesce(l.column_name, b.column_name) AS column_name, coalesce(l.lookup_key, b.lookup_key) AS lookup_key,
       l.run_id IS NOT NULL AS in_live, b.run_id IS NOT NULL AS in_backup,
       l.value AS live_value, b.value AS backup_value
FROM live_lookup l FULL OUTER JOIN backup_lookup b
  ON l.run_id = b.run_id AND l.slot_id = b.slot_id AND l.column_name = b.column_name
     AND l.lookup_key IS NOT DISTINCT FROM b.lookup_key
WHERE l.run_id IS NULL OR b.run_id IS NULL OR l.value IS DISTINCT FROM b.value""")

# Key shapes of the specs whose non-empty keys all are columns of a content table,
# with each content row's key parts over all markets (copies merged).
_KEY_SHAPE_CTES = """,
kshape_list AS (SELECT DISTINCT table_name, key_cols FROM dspecs WHERE table_name IN (""" + CONTENT_TABLE_LIST + """)),
kelems AS (
  SELECT table_name, key_cols, k, pos
  FROM (SELECT *, unnest(key_cols) AS k, generate_subscripts(key_cols, 1) AS pos FROM kshape_list)
),
kshapes AS (
  SELECT e.table_name, e.key_cols FROM kelems e
  LEFT JOIN inv ON inv.table_name = e.table_name AND inv.column_name = lower(e.k)
  GROUP BY e.table_name, e.key_cols
  HAVING count(*) FILTER (WHERE e.k <> '' AND inv.column_name IS NULL) = 0
),
ckeyed AS (
  SELECT e.table_name, e.key_cols, cr.m_tpid AS tpid, cr.m_eapid AS eapid, cr.r_ord AS row_ord,
         CASE WHEN count(l.val) = count(*) THEN string_agg(l.val, '' ORDER BY e.pos) END AS lookup_key,
         list(l.val ORDER BY e.pos) AS parts
  FROM kelems e JOIN kshapes s ON s.table_name = e.table_name AND s.key_cols = e.key_cols
  JOIN content_rows cr ON cr.t_name = e.table_name
  LEFT JOIN long l ON l.t_name = cr.t_name AND l.r_ord = cr.r_ord AND l.col = lower(e.k)
  WHERE e.k <> ''
  GROUP BY e.table_name, e.key_cols, cr.m_tpid, cr.m_eapid, cr.r_ord
),
copies AS (
  SELECT t_name, r_ord, count(*) AS n FROM (
    SELECT 'offer_content' AS t_name, row_ord AS r_ord FROM offer_content UNION ALL
    SELECT 'hotel_content', row_ord FROM hotel_content UNION ALL
    SELECT 'segment_content', row_ord FROM segment_content UNION ALL
    SELECT 'config_loyalty', row_ord FROM config_loyalty) GROUP BY t_name, r_ord
),
ckeyed_rows AS (
  SELECT c.* FROM ckeyed c JOIN copies cp ON cp.t_name = c.table_name AND cp.r_ord = c.row_ord, range(cp.n)
)"""

KEY_SHAPE_CHAIN = SPEC_CHAIN + _CONTENT_CTES + _KEY_SHAPE_CTES

COMPOSITE_KEY_SQL = KEY_SHAPE_CHAIN + "\nSELECT table_name, key_cols, row_ord, lookup_key FROM ckeyed_rows"

LAST_ROW_PER_KEY_SQL = KEY_SHAPE_CHAIN + """
SELECT table_name, key_cols, tpid, eapid, lookup_key, max(row_ord) AS row_ord
FROM ckeyed GROUP BY table_name, key_cols, tpid, eapid, lookup_key"""

LOOKUP_KEY_COLLISIONS_SQL = KEY_SHAPE_CHAIN + """
SELECT table_name, key_cols, tpid, eapid, lookup_key, count(DISTINCT parts) AS tuples, count(*) AS rows
FROM ckeyed_rows WHERE lookup_key IS NOT NULL
GROUP BY table_name, key_cols, tpid, eapid, lookup_key HAVING count(DISTINCT parts) >= 2"""

CONTENT_KEY_CONFLICTS_SQL = KEY_SHAPE_CHAIN + """,
sig AS (
  SELECT t_name, r_ord, string_agg(col || '=' || coalesce(val, '<null>'), '|' ORDER BY col) AS s
  FROM long WHERE col NOT IN ('row_ord', 'updated_utc') GROUP BY t_name, r_ord
),
upd AS (
  SELECT DISTINCT 'offer_content' AS t_name, row_ord AS r_ord, updated_utc FROM offer_content UNION ALL
  SELECT DISTINCT 'hotel_content', row_ord, updated_utc FROM hotel_content UNION ALL
  SELECT DISTINCT 'segment_content', row_ord, updated_utc FROM segment_content
),
k AS (
  SELECT c.*, sig.s, upd.updated_utc FROM ckeyed c
  JOIN sig ON sig.t_name = c.table_name AND sig.r_ord = c.row_ord
  LEFT JOIN upd ON upd.t_name = c.table_name AND upd.r_ord = c.row_ord
),
g AS (
  SELECT table_name, key_cols, tpid, eapid, lookup_key, count(DISTINCT row_ord) AS rows,
         count(DISTINCT s) > 1 AS differing, max(row_ord) AS winner_row_ord,
         arg_max(updated_utc, row_ord) AS win_upd, max(updated_utc) AS max_upd
  FROM k GROUP BY table_name, key_cols, tpid, eapid, lookup_key
)
SELECT table_name, key_cols, tpid, eapid, lookup_key, rows, differing, winner_row_ord,
       coalesce(max_upd > win_upd, false) AS late_winner
FROM g WHERE rows >= 2"""

NULL_KEY_ENTRIES_SQL = LOOKUP_CHAIN + """
SELECT n.run_id, n.slot_id, count(DISTINCT k.r_ord) AS null_rows, max(k.r_ord) AS winner_row_ord
FROM (SELECT DISTINCT run_id, slot_id, table_name, key_cols, tpid, eapid FROM needs) n
JOIN keyed k ON k.table_name = n.table_name AND k.key_cols = n.key_cols AND k.tpid = n.tpid AND k.eapid = n.eapid
WHERE k.lookup_key IS NULL
GROUP BY n.run_id, n.slot_id"""

SLOT_SIZES_SQL = LOOKUP_CHAIN + """,
ok_needs AS (SELECT * FROM needs WHERE status = 'ok'),
ent AS (
  SELECT run_id, slot_id, column_name, count(*) AS entries, count(*) FILTER (WHERE value IS NULL) AS null_values
  FROM entries WHERE status = 'ok' GROUP BY run_id, slot_id, column_name
),
src AS (
  SELECT n.run_id, n.slot_id, n.column_name, count(*) AS source_rows
  FROM ok_needs n
  JOIN keyed k ON k.table_name = n.table_name AND k.key_cols = n.key_cols AND k.tpid = n.tpid AND k.eapid = n.eapid
  JOIN (SELECT t_name, r_ord, count(*) AS c FROM (
          SELECT 'offer_content' AS t_name, row_ord AS r_ord FROM offer_content UNION ALL
          SELECT 'hotel_content', row_ord FROM hotel_content UNION ALL
          SELECT 'segment_content', row_ord FROM segment_content UNION ALL
          SELECT 'config_loyalty', row_ord FROM config_loyalty) GROUP BY t_name, r_ord) cp
    ON cp.t_name = n.table_name AND cp.r_ord = k.r_ord, range(cp.c)
  GROUP BY n.run_id, n.slot_id, n.column_name
)
SELECT n.run_id, n.slot_id, n.column_name, coalesce(e.entries, 0) AS entries, coalesce(e.null_values, 0) AS null_values,
       coalesce(s.source_rows, 0) AS source_rows
FROM ok_needs n LEFT JOIN ent e USING (run_id, slot_id, column_name) LEFT JOIN src s USING (run_id, slot_id, column_name)"""

EMPTY_SLOTS_SQL = LOOKUP_CHAIN + """
SELECT w.run_id, w.slot_id, w.table_name
FROM winners w JOIN run_state rs USING (run_id)
WHERE rs.status = 'ok'
  AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.run_id = w.run_id AND e.slot_id = w.slot_id)"""

SUPERSEDED_RUNS_SQL = SPEC_CHAIN + """,
parts AS (
  SELECT r.run_id, r.started_utc, r.env_type, r.job_type, CASE WHEN r.job_type = 'prod' THEN NULL ELSE r.test_type END AS tt,
    CASE WHEN r.job_type = 'prod' THEN CAST(timezone('America/Los_Angeles', r.started_utc) AS DATE)
         ELSE CAST(try_strptime(r.run_date, '%Y-%m-%d') AS DATE) END AS ld,
    r.locale_name, r.cpgn_type
  FROM runs r JOIN run_state s USING (run_id) WHERE s.status = 'ok'
),
ranked AS (
  SELECT run_id, first_value(run_id) OVER (
    PARTITION BY env_type, job_type, tt, ld, locale_name, cpgn_type ORDER BY started_utc DESC, run_id DESC) AS kept_run_id
  FROM parts
)
SELECT run_id, kept_run_id FROM ranked WHERE run_id <> kept_run_id"""

LOAD_CONTENT_TABLES_SQL = SPEC_CHAIN + """,
needs_t AS (
  SELECT DISTINCT d.run_id, d.table_name, m.tpid, m.eapid FROM dspecs d JOIN market m USING (run_id)
  WHERE d.table_name <> 'config_loyalty' AND m.tpid IS NOT NULL AND m.eapid IS NOT NULL
),
bad_runs AS (
  SELECT DISTINCT run_id FROM dspecs d
  WHERE d.table_name <> 'config_loyalty'
    AND (NOT EXISTS (SELECT 1 FROM reg WHERE reg.table_name = d.table_name)
         OR d.table_name NOT IN ('offer_content', 'hotel_content', 'segment_content'))
),
c AS (
  SELECT 'offer_content' AS table_name, tpid, eapid, row_ord FROM offer_content UNION ALL
  SELECT 'hotel_content', tpid, eapid, row_ord FROM hotel_content UNION ALL
  SELECT 'segment_content', tpid, eapid, row_ord FROM segment_content
)
SELECT n.run_id, n.table_name, c.row_ord FROM needs_t n
JOIN c ON c.table_name = n.table_name AND c.tpid = n.tpid AND c.eapid = n.eapid
WHERE n.run_id NOT IN (SELECT run_id FROM bad_runs)"""

LOAD_OVERRIDE_TABLES_SQL = SPEC_CHAIN + """
SELECT n.run_id, 'config_loyalty' AS table_name, c.row_ord
FROM (SELECT DISTINCT d.run_id, m.tpid, m.eapid FROM dspecs d JOIN market m USING (run_id)
      WHERE d.table_name = 'config_loyalty' AND m.tpid IS NOT NULL AND m.eapid IS NOT NULL) n
JOIN config_loyalty c ON c.tpid = n.tpid AND c.eapid = n.eapid"""

UNION_SOURCES_SQL = (
    "SELECT * FROM (" + LOAD_CONTENT_TABLES_SQL + ") UNION ALL SELECT * FROM (" + LOAD_OVERRIDE_TABLES_SQL + ")"
)

HOT_LOOKUP_KEYS_SQL = KEY_SHAPE_CHAIN + """,
per_key AS (
  SELECT table_name, key_cols, tpid, eapid, lookup_key, count(*) AS n
  FROM ckeyed_rows GROUP BY table_name, key_cols, tpid, eapid, lookup_key
),
ranked AS (
  SELECT *, count(*) OVER w AS keys, sum(n) OVER w AS total_rows,
         row_number() OVER (PARTITION BY table_name, key_cols, tpid, eapid
                            ORDER BY n DESC, lookup_key DESC NULLS LAST) AS rk
  FROM per_key WINDOW w AS (PARTITION BY table_name, key_cols, tpid, eapid)
)
SELECT table_name, key_cols, tpid, eapid, keys, total_rows, lookup_key AS hot_key, n AS hot_rows,
       n / total_rows AS hot_share
FROM ranked WHERE rk = 1"""

PUBLISH_MANIFEST_SQL = SPEC_CHAIN + """,
parts AS (
  SELECT r.run_id, r.started_utc, r.env_type, r.job_type,
    CASE WHEN r.job_type = 'prod' THEN NULL ELSE r.test_type END AS test_type,
    CASE WHEN r.job_type = 'prod' THEN CAST(timezone('America/Los_Angeles', r.started_utc) AS DATE)
         ELSE CAST(try_strptime(r.run_date, '%Y-%m-%d') AS DATE) END AS launch_date,
    r.locale_name, r.cpgn_type
  FROM runs r JOIN run_state s USING (run_id) WHERE s.status = 'ok'
)
SELECT run_id, env_type, job_type, test_type, launch_date, locale_name, cpgn_type FROM parts
QUALIFY row_number() OVER (PARTITION BY env_type, job_type, test_type, launch_date, locale_name, cpgn_type
                           ORDER BY started_utc DESC, run_id DESC) = 1"""
