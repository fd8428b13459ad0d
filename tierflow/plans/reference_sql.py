"""Reference SQL for the layers, written for DuckDB over the landing tables.

Each constant is a complete query over views named like the tables
(``customer_landing``, ``landing_files``, ``dim_customer_hist``, ...).  The
tests run them in DuckDB and compare with the Spark results; they state the
same rules as the Spark operators in plain set-based SQL.
"""

from __future__ import annotations

# Content hash of silver, as SQL over the typed bronze columns.
LEGACY_HASH_SQL = """sha256(concat_ws('||', CAST(c_custkey AS VARCHAR), c_name, c_address,
                CAST(c_nationkey AS VARCHAR), c_phone, CAST(c_acctbal AS VARCHAR),
                c_mktsegment, c_comment, c_email))"""

# The unambiguous hash: name=length:value of non-NULL columns, sorted by name.
SAFE_HASH_SQL = "sha256(concat_ws(chr(31), " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN '{c}=' || CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR)"
    f" || ':' || CAST({c} AS VARCHAR) END"
    for c in ["c_acctbal", "c_address", "c_comment", "c_custkey", "c_email", "c_mktsegment", "c_name",
              "c_nationkey", "c_phone"]) + "))"

# Shared CTEs: typed bronze rows, run versions, run winners, silver images
# (rows that changed silver), the change feed and the opened gold versions.
LAYER_CTES = r"""
WITH runs AS (
  SELECT delivery_id, min(delivered_at) AS delivered_at,
         CAST(row_number() OVER (ORDER BY min(delivered_at), delivery_id) AS BIGINT) AS v
  FROM landing_files GROUP BY delivery_id
),
trimmed AS (
  SELECT l.file_name, l.line_no, f.delivery_id, f.delivered_at AS date_added,
         l.c_custkey AS raw_key, l.c_nationkey AS raw_nation, l.c_acctbal AS raw_bal,
         regexp_replace(l.c_custkey, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS t_key,
         regexp_replace(l.c_nationkey, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS t_nation,
         regexp_replace(l.c_acctbal, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS t_bal,
         l.c_name, l.c_address, l.c_phone, l.c_mktsegment, l.c_comment, l.c_email
  FROM customer_landing l JOIN landing_files f USING (file_name)
),
bronze AS (
  SELECT file_name, line_no, delivery_id, date_added, file_name AS source_filename,
         CASE WHEN regexp_full_match(t_key, '[+-]?[0-9]+') THEN TRY_CAST(t_key AS BIGINT) END AS c_custkey,
         c_name, c_address,
         CASE WHEN regexp_full_match(t_nation, '[+-]?[0-9]+') THEN TRY_CAST(t_nation AS INTEGER) END AS c_nationkey,
         c_phone,
         CASE WHEN regexp_full_match(t_bal, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_bal AS DOUBLE) END AS c_acctbal,
         c_mktsegment, c_comment, c_email, raw_key, raw_nation, raw_bal
  FROM trimmed
),
bronze_rows AS (
  SELECT *, CASE WHEN (raw_key IS NOT NULL AND c_custkey IS NULL)
                   OR (raw_nation IS NOT NULL AND c_nationkey IS NULL)
                   OR (raw_bal IS NOT NULL AND c_acctbal IS NULL)
            THEN '{' || concat_ws(',',
                 CASE WHEN raw_key IS NOT NULL AND c_custkey IS NULL THEN '"c_custkey":' || to_json(raw_key) END,
                 CASE WHEN raw_nation IS NOT NULL AND c_nationkey IS NULL THEN '"c_nationkey":' || to_json(raw_nation) END,
                 CASE WHEN raw_bal IS NOT NULL AND c_acctbal IS NULL THEN '"c_acctbal":' || to_json(raw_bal) END) || '}'
            END AS _rescued_data
  FROM bronze
),
hashed AS (
  SELECT b.*, r.v, r.delivered_at AS ts,
         HASH_EXPRESSION AS hash_value
  FROM bronze_rows b JOIN runs r USING (delivery_id)
),
winners AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY delivery_id, c_custkey) AS records,
           row_number() OVER (PARTITION BY delivery_id, c_custkey
                              ORDER BY source_filename DESC, hash_value DESC) AS rn
    FROM hashed WHERE c_custkey IS NOT NULL) WHERE rn = 1
),
chained AS (
  SELECT *, lag(hash_value) OVER (PARTITION BY c_custkey ORDER BY v) AS prev_hash FROM winners
),
images AS (
  SELECT *,
    lag(c_name) OVER w AS p_name, lag(c_address) OVER w AS p_address,
    lag(c_nationkey) OVER w AS p_nationkey, lag(c_phone) OVER w AS p_phone,
    lag(c_acctbal) OVER w AS p_acctbal, lag(c_mktsegment) OVER w AS p_mktsegment,
    lag(c_comment) OVER w AS p_comment, lag(c_email) OVER w AS p_email,
    lag(source_filename) OVER w AS p_source, lag(date_added) OVER w AS p_added,
    lag(hash_value) OVER w AS p_hash,
    row_number() OVER w AS image_no,
    row_number() OVER (PARTITION BY c_custkey ORDER BY v DESC) AS image_from_last
  FROM chained WHERE prev_hash IS NULL OR prev_hash <> hash_value
  WINDOW w AS (PARTITION BY c_custkey ORDER BY v)
),
silver AS (
  SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
         c_comment, c_email, source_filename, date_added, hash_value
  FROM images WHERE image_from_last = 1
),
feed AS (
  SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
         c_comment, c_email, source_filename, date_added, hash_value,
         CASE WHEN image_no = 1 THEN 'insert' ELSE 'update_postimage' END AS _change_type,
         v AS _commit_version, ts AS _commit_timestamp
  FROM images
  UNION ALL
  SELECT c_custkey, p_name, p_address, p_nationkey, p_phone, p_acctbal, p_mktsegment,
         p_comment, p_email, p_source, p_added, p_hash, 'update_preimage', v, ts
  FROM images WHERE image_no > 1
),
hist AS (
  SELECT dim_customer_id, c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal,
         c_mktsegment, c_comment, CAST(NULL AS VARCHAR) AS c_email, source_filename,
         start_date, end_date, is_current
  FROM dim_customer_hist
),
hist_current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY c_custkey
                                 ORDER BY start_date DESC, dim_customer_id DESC) AS rn
    FROM hist WHERE is_current) WHERE rn = 1
),
gold_seq AS (
  SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
         c_comment, c_email, source_filename, CAST(0 AS BIGINT) AS v,
         CAST(NULL AS TIMESTAMPTZ) AS ts
  FROM hist_current WHERE c_custkey IN (SELECT c_custkey FROM feed)
  UNION ALL
  SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
         c_comment, c_email, source_filename, _commit_version, _commit_timestamp
  FROM feed WHERE _change_type IN ('insert', 'update_postimage')
),
gold_marked AS (
  SELECT *, row_number() OVER w = 1
      OR c_name IS DISTINCT FROM lag(c_name) OVER w
      OR c_address IS DISTINCT FROM lag(c_address) OVER w
      OR c_nationkey IS DISTINCT FROM lag(c_nationkey) OVER w
      OR c_phone IS DISTINCT FROM lag(c_phone) OVER w
      OR c_acctbal IS DISTINCT FROM lag(c_acctbal) OVER w
      OR c_mktsegment IS DISTINCT FROM lag(c_mktsegment) OVER w
      OR c_comment IS DISTINCT FROM lag(c_comment) OVER w
      OR c_email IS DISTINCT FROM lag(c_email) OVER w AS opens
  FROM gold_seq
  WINDOW w AS (PARTITION BY c_custkey ORDER BY v)
),
opened AS (
  SELECT *, lead(ts) OVER (PARTITION BY c_custkey ORDER BY v) AS next_start
  FROM gold_marked WHERE v > 0 AND opens
),
first_open AS (SELECT c_custkey, min(ts) AS first_start FROM opened GROUP BY c_custkey),
gold AS (
  SELECT h.dim_customer_id, h.c_custkey, h.c_name, h.c_address, h.c_nationkey, h.c_phone,
         h.c_acctbal, h.c_mktsegment, h.c_comment, h.c_email, h.source_filename, h.start_date,
         CASE WHEN f.c_custkey IS NULL THEN h.end_date ELSE coalesce(h.end_date, f.first_start) END AS end_date,
         CASE WHEN f.c_custkey IS NULL THEN h.is_current ELSE false END AS is_current
  FROM hist h LEFT JOIN first_open f USING (c_custkey)
  UNION ALL
  SELECT CAST((SELECT max(dim_customer_id) FROM dim_customer_hist)
              + row_number() OVER (ORDER BY ts, c_custkey, v) AS BIGINT),
         c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
         c_comment, c_email, source_filename, ts, next_start, next_start IS NULL
  FROM opened
)
"""

SAFE_LAYER_CTES = LAYER_CTES.replace("HASH_EXPRESSION", SAFE_HASH_SQL)
LAYER_CTES = LAYER_CTES.replace("HASH_EXPRESSION", LEGACY_HASH_SQL)

BRONZE_ROWS_SQL = LAYER_CTES + """
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       c_email, _rescued_data, source_filename, date_added
FROM bronze_rows
"""

SILVER_ROWS_SQL = LAYER_CTES + "SELECT * FROM silver"

CHANGE_FEED_SQL = LAYER_CTES + "SELECT * FROM feed"

GOLD_ROWS_SQL = LAYER_CTES + "SELECT * FROM gold"

BRONZE_VALIDATION_REPORT_SQL = LAYER_CTES + """
SELECT count(*) AS total_rows, count(DISTINCT c_custkey) AS distinct_keys,
       count(*) FILTER (WHERE source_filename IS NULL OR date_added IS NULL) AS rows_without_lineage,
       count(DISTINCT source_filename) AS distinct_files, count(DISTINCT date_added) AS runs,
       count(*) FILTER (WHERE _rescued_data IS NOT NULL) AS rescued_rows,
       count(*) FILTER (WHERE c_custkey IS NULL) AS null_key_rows
FROM bronze_rows
"""

SILVER_VALIDATION_REPORT_SQL = LAYER_CTES + """
SELECT count(*) AS total_rows, count(DISTINCT c_custkey) AS distinct_keys,
       count(DISTINCT source_filename) AS distinct_files,
       (SELECT count(*) FROM (SELECT c_custkey FROM silver GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE hash_value IS NULL) AS missing_hashes,
       max(date_added) AS last_date_added,
       (SELECT count(*) FROM silver WHERE date_added = (SELECT max(date_added) FROM silver)) AS rows_last_run
FROM silver
"""

GOLD_VALIDATION_REPORT_SQL = LAYER_CTES + """
SELECT count(*) AS total_rows, count(DISTINCT c_custkey) AS distinct_keys,
       count(DISTINCT source_filename) AS distinct_files,
       (SELECT count(*) FROM (SELECT c_custkey FROM gold GROUP BY 1 HAVING count(*) > 1)) AS keys_with_history,
       min(start_date) AS first_start, max(start_date) AS last_start,
       max(length(c_name)) AS max_name_length, max(length(c_address)) AS max_address_length,
       count(*) FILTER (WHERE end_date IS NOT NULL) AS closed_rows,
       count(*) FILTER (WHERE end_date IS NULL AND NOT is_current) AS open_not_current,
       count(*) FILTER (WHERE end_date IS NOT NULL AND is_current) AS closed_but_current
FROM gold
"""

LAYER_ROW_COUNTS_SQL = LAYER_CTES + """
SELECT 'bronze' AS layer, count(*) AS rows, count(DISTINCT c_custkey) AS distinct_keys,
       count(DISTINCT source_filename) AS distinct_files FROM bronze_rows
UNION ALL
SELECT 'silver', count(*), count(DISTINCT c_custkey), count(DISTINCT source_filename) FROM silver
UNION ALL
SELECT 'gold', count(*), count(DISTINCT c_custkey), count(DISTINCT source_filename) FROM gold
"""

TIME_RANGE_SQL = LAYER_CTES + """
SELECT (SELECT max(date_added) FROM silver) AS silver_last_added,
       min(start_date) AS gold_first_start, max(start_date) AS gold_last_start,
       max(end_date) AS gold_last_end
FROM gold
"""

COLUMN_MAX_LENGTHS_SQL = LAYER_CTES + """,
lens AS (
  SELECT 'c_name' AS column_name, length(c_name) AS len FROM gold UNION ALL
  SELECT 'c_address', length(c_address) FROM gold UNION ALL
  SELECT 'c_phone', length(c_phone) FROM gold UNION ALL
  SELECT 'c_mktsegment', length(c_mktsegment) FROM gold UNION ALL
  SELECT 'c_comment', length(c_comment) FROM gold UNION ALL
  SELECT 'c_email', length(c_email) FROM gold UNION ALL
  SELECT 'source_filename', length(source_filename) FROM gold
)
SELECT column_name, CAST(max(len) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE len = m) AS longest_rows
FROM (SELECT *, max(len) OVER (PARTITION BY column_name) AS m FROM lens)
GROUP BY column_name
"""

PREVIEW_ROWS_SQL = LAYER_CTES + "SELECT * FROM gold ORDER BY dim_customer_id LIMIT 10"

MISSING_HASH_COUNT_SQL = LAYER_CTES + """
SELECT count(*) AS rows, count(*) FILTER (WHERE hash_value IS NULL) AS missing_hashes FROM silver
"""

NEW_COLUMN_PROPAGATION_SQL = LAYER_CTES + """
SELECT 'bronze' AS layer, true AS has_column, count(c_email) AS filled_rows, count(*) AS rows FROM bronze_rows
UNION ALL SELECT 'silver', true, count(c_email), count(*) FROM silver
UNION ALL SELECT 'gold', true, count(c_email), count(*) FROM gold
"""

INFER_LANDING_SCHEMA_SQL = r"""
WITH hc AS (
  SELECT file_name, delivered_at, delivery_id,
         unnest(string_split(header, ',')) AS column_name,
         unnest(range(1, len(string_split(header, ',')) + 1)) AS position
  FROM landing_files
),
firsts AS (
  SELECT column_name, file_name AS first_file, CAST(position AS INTEGER) AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name
                                 ORDER BY delivered_at, delivery_id, file_name) AS rn FROM hc)
  WHERE rn = 1
),
vals AS (
  SELECT column_name, regexp_replace(value, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS t
  FROM (UNPIVOT (SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal,
                        c_mktsegment, c_comment, c_email FROM customer_landing)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
),
stats AS (
  SELECT column_name, count(*) AS n,
    count(*) FILTER (WHERE regexp_full_match(t, '[+-]?[0-9]+')
                     AND TRY_CAST(t AS BIGINT) BETWEEN -2147483648 AND 2147483647) AS n_int,
    count(*) FILTER (WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL) AS n_long,
    count(*) FILTER (WHERE regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                     AND TRY_CAST(t AS DOUBLE) IS NOT NULL) AS n_double
  FROM vals GROUP BY column_name
)
SELECT f.column_name,
       CASE WHEN s.n IS NULL THEN 'string' WHEN n_int = n THEN 'int' WHEN n_long = n THEN 'bigint'
            WHEN n_double = n THEN 'double' ELSE 'string' END AS inferred_type,
       first_file, position
FROM firsts f LEFT JOIN stats s USING (column_name)
"""

LANDING_HEADER_GROUPS_SQL = """
SELECT header, count(*) AS files, CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       CAST(len(string_split(header, ',')) AS INTEGER) AS column_count
FROM landing_files f LEFT JOIN (SELECT file_name, count(*) AS n FROM customer_landing GROUP BY 1) c
  USING (file_name)
GROUP BY header
"""

RESCUED_ROWS_SQL = LAYER_CTES + """
SELECT file_name, line_no, raw_key AS key_text, _rescued_data FROM bronze_rows
WHERE _rescued_data IS NOT NULL
"""

NULL_KEY_QUARANTINE_SQL = LAYER_CTES + r"""
SELECT file_name, line_no, raw_key,
       CASE WHEN raw_key IS NULL OR trim(regexp_replace(raw_key, '[\t\r\n\f\x0B]', ' ', 'g')) = ''
            THEN 'missing' ELSE 'unparsable' END AS reason
FROM bronze_rows WHERE c_custkey IS NULL
"""

LANDING_VALUE_PROFILE_SQL = LAYER_CTES + r""",
raw AS (
  SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
         c_email FROM customer_landing
),
allv AS (
  SELECT column_name, value FROM raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, c_email))
),
bad AS (
  SELECT 'c_custkey' AS column_name, count(*) FILTER (WHERE raw_key IS NOT NULL AND c_custkey IS NULL) AS unparsable FROM bronze_rows
  UNION ALL SELECT 'c_nationkey', count(*) FILTER (WHERE raw_nation IS NOT NULL AND c_nationkey IS NULL) FROM bronze_rows
  UNION ALL SELECT 'c_acctbal', count(*) FILTER (WHERE raw_bal IS NOT NULL AND c_acctbal IS NULL) FROM bronze_rows
)
SELECT column_name, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$')) AS untrimmed,
       coalesce(max(b.unparsable), 0) AS unparsable,
       count(DISTINCT value) AS distinct_values
FROM allv LEFT JOIN bad b USING (column_name)
GROUP BY column_name
"""

NATION_REFERENCE_CHECK_SQL = LAYER_CTES + """,
per AS (
  SELECT raw_nation AS raw_value, any_value(c_nationkey) AS parsed_value, count(*) AS records
  FROM bronze_rows GROUP BY raw_nation
)
SELECT raw_value, parsed_value, records,
       CASE WHEN raw_value IS NULL THEN 'missing' WHEN parsed_value IS NULL THEN 'unparsable'
            ELSE 'unknown' END AS reason
FROM per
WHERE raw_value IS NULL OR parsed_value IS NULL
   OR parsed_value NOT IN (SELECT n_nationkey FROM nation)
"""

INGESTED_FILES_SQL = LAYER_CTES + """
SELECT source_filename, count(*) AS records, max(date_added) AS date_added,
       CAST(row_number() OVER (ORDER BY source_filename) AS INTEGER) AS ordinal
FROM bronze_rows GROUP BY source_filename
"""

ROWS_PER_RUN_SQL = LAYER_CTES + """
SELECT date_added, count(*) AS rows, count(DISTINCT source_filename) AS files,
       count(DISTINCT c_custkey) AS keys
FROM bronze_rows GROUP BY date_added
"""

DUPLICATE_KEYS_IN_RUN_SQL = LAYER_CTES + """
SELECT delivery_id, c_custkey, count(*) AS records, count(DISTINCT file_name) AS files,
       count(DISTINCT {'a': c_custkey, 'b': c_name, 'c': c_address, 'd': c_nationkey,
                       'e': c_phone, 'f': c_acctbal, 'g': c_mktsegment, 'h': c_comment,
                       'i': c_email}) AS distinct_contents
FROM bronze_rows WHERE c_custkey IS NOT NULL
GROUP BY delivery_id, c_custkey HAVING count(*) > 1
"""

RESENT_FILES_SQL = LAYER_CTES + """,
content AS (
  SELECT file_name, count(*) AS records,
         string_agg(to_json({'a': c_custkey, 'b': c_name, 'c': c_address, 'd': c_nationkey,
                             'e': c_phone, 'f': c_acctbal, 'g': c_mktsegment, 'h': c_comment,
                             'i': c_email}), chr(1)
                    ORDER BY to_json({'a': c_custkey, 'b': c_name, 'c': c_address, 'd': c_nationkey,
                             'e': c_phone, 'f': c_acctbal, 'g': c_mktsegment, 'h': c_comment,
                             'i': c_email})) AS body
  FROM customer_landing GROUP BY file_name
),
placed AS (
  SELECT c.*, f.delivered_at, r.v FROM content c JOIN landing_files f USING (file_name)
  JOIN runs r USING (delivery_id)
)
SELECT a.file_name, min_by(b.file_name, (b.v, b.file_name)) AS original, a.delivered_at, a.records
FROM placed a JOIN placed b ON a.body = b.body AND a.records = b.records AND b.v < a.v
GROUP BY a.file_name, a.delivered_at, a.records
"""

LATE_FILES_SQL = LAYER_CTES + """,
f AS (
  SELECT lf.file_name, lf.delivered_at, r.v,
         strptime(regexp_extract(lf.file_name, 'customer_([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') AS extract_at
  FROM landing_files lf JOIN runs r USING (delivery_id)
)
SELECT a.file_name, a.extract_at, a.delivered_at,
       (SELECT max(b.extract_at) FROM f b WHERE b.v < a.v) AS newest_before
FROM f a
WHERE (SELECT max(b.extract_at) FROM f b WHERE b.v < a.v) > a.extract_at
"""

ROWS_FROM_FILE_SQL = LAYER_CTES + """
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       c_email, _rescued_data, source_filename, date_added
FROM bronze_rows WHERE contains(source_filename, '_resend')
"""

LINEAGE_PROJECTION_SQL = LAYER_CTES + """
SELECT c_custkey, date_added, source_filename FROM bronze_rows WHERE source_filename IS NOT NULL
"""

FILE_SELF_JOIN_SQL = LAYER_CTES + """
SELECT a.c_custkey, a.source_filename AS a_source_filename, a.c_acctbal AS a_c_acctbal,
       a.c_mktsegment AS a_c_mktsegment, b.source_filename AS b_source_filename,
       b.date_added AS b_date_added, b.c_acctbal AS b_c_acctbal, b.c_mktsegment AS b_c_mktsegment
FROM (SELECT * FROM bronze_rows WHERE contains(source_filename, '_resend') AND c_custkey IS NOT NULL) a
JOIN bronze_rows b ON a.c_custkey = b.c_custkey
"""

REPEATED_KEYS_SQL = LAYER_CTES + """
SELECT c_custkey, count(*) AS records, count(DISTINCT date_added) AS runs,
       row_number() OVER (ORDER BY count(*) DESC, c_custkey) AS rank
FROM bronze_rows WHERE c_custkey IS NOT NULL
GROUP BY c_custkey HAVING count(*) > 1
"""

LATEST_RECORD_PER_KEY_SQL = LAYER_CTES + """
SELECT delivery_id, c_custkey, source_filename AS file_name, hash_value, records FROM winners
"""

ROW_HASH_LEGACY_SQL = LAYER_CTES + "SELECT file_name, line_no, hash_value FROM hashed"

LEGACY_HASH_COLLISIONS_SQL = LAYER_CTES + """,
paired AS (
  SELECT *, lag(delivery_id) OVER w AS p_delivery, lag(hash_value) OVER w AS p_hash,
         lag({'a': c_name, 'b': c_address, 'c': c_nationkey, 'd': c_phone, 'e': c_acctbal,
              'f': c_mktsegment, 'g': c_comment, 'h': c_email}) OVER w AS p_vals
  FROM winners WINDOW w AS (PARTITION BY c_custkey ORDER BY v)
)
SELECT c_custkey, delivery_id, p_delivery AS previous_delivery_id FROM paired
WHERE p_delivery IS NOT NULL AND hash_value = p_hash
  AND {'a': c_name, 'b': c_address, 'c': c_nationkey, 'd': c_phone, 'e': c_acctbal,
       'f': c_mktsegment, 'g': c_comment, 'h': c_email} IS DISTINCT FROM p_vals
"""

SILVER_UPSERT_REPLACE_ALL_SQL = LAYER_CTES + """
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       c_email, source_filename, date_added, hash_value
FROM winners QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY v DESC) = 1
"""

_AS_OF_SELECT = """
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       c_email, source_filename, date_added, hash_value
FROM feed WHERE _change_type IN ('insert', 'update_postimage') AND {bound}
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY _commit_version DESC) = 1
"""

SILVER_AS_OF_VERSION_SQL = LAYER_CTES + _AS_OF_SELECT.format(
    bound="_commit_version <= (SELECT (count(*) + 1) // 2 FROM runs)")

SILVER_AS_OF_TIME_SQL = LAYER_CTES + _AS_OF_SELECT.format(
    bound="_commit_timestamp <= TIMESTAMPTZ '2025-04-01 00:00:00+00'")

SNAPSHOT_DIFF_SQL = LAYER_CTES + """,
s1 AS (""" + _AS_OF_SELECT.format(
    bound="_commit_version <= (SELECT (count(*) + 1) // 2 FROM runs)") + """),
s2 AS (""" + _AS_OF_SELECT.format(bound="true") + """)
SELECT b.c_custkey,
       CASE WHEN a.c_custkey IS NULL THEN 'added'
            WHEN a.hash_value IS DISTINCT FROM b.hash_value THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN a.c_custkey IS NOT NULL AND a.hash_value IS DISTINCT FROM b.hash_value THEN
         list_filter([
           CASE WHEN a.c_custkey IS DISTINCT FROM b.c_custkey THEN 'c_custkey' END,
           CASE WHEN a.c_name IS DISTINCT FROM b.c_name THEN 'c_name' END,
           CASE WHEN a.c_address IS DISTINCT FROM b.c_address THEN 'c_address' END,
           CASE WHEN a.c_nationkey IS DISTINCT FROM b.c_nationkey THEN 'c_nationkey' END,
           CASE WHEN a.c_phone IS DISTINCT FROM b.c_phone THEN 'c_phone' END,
           CASE WHEN a.c_acctbal IS DISTINCT FROM b.c_acctbal THEN 'c_acctbal' END,
           CASE WHEN a.c_mktsegment IS DISTINCT FROM b.c_mktsegment THEN 'c_mktsegment' END,
           CASE WHEN a.c_comment IS DISTINCT FROM b.c_comment THEN 'c_comment' END,
           CASE WHEN a.c_email IS DISTINCT FROM b.c_email THEN 'c_email' END], lambda x: x IS NOT NULL)
         ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM s2 b LEFT JOIN s1 a USING (c_custkey)
"""

CHANGED_COLUMNS_PER_UPDATE_SQL = LAYER_CTES + """,
pairs AS (
  SELECT post.c_custkey, post._commit_version, [
    CASE WHEN pre.c_name IS DISTINCT FROM post.c_name THEN 'c_name' END,
    CASE WHEN pre.c_address IS DISTINCT FROM post.c_address THEN 'c_address' END,
    CASE WHEN pre.c_nationkey IS DISTINCT FROM post.c_nationkey THEN 'c_nationkey' END,
    CASE WHEN pre.c_phone IS DISTINCT FROM post.c_phone THEN 'c_phone' END,
    CASE WHEN pre.c_acctbal IS DISTINCT FROM post.c_acctbal THEN 'c_acctbal' END,
    CASE WHEN pre.c_mktsegment IS DISTINCT FROM post.c_mktsegment THEN 'c_mktsegment' END,
    CASE WHEN pre.c_comment IS DISTINCT FROM post.c_comment THEN 'c_comment' END,
    CASE WHEN pre.c_email IS DISTINCT FROM post.c_email THEN 'c_email' END] AS names
  FROM feed post JOIN feed pre
    ON pre.c_custkey = post.c_custkey AND pre._commit_version = post._commit_version
   AND pre._change_type = 'update_preimage' AND post._change_type = 'update_postimage'
)
SELECT c_custkey, _commit_version, column_name FROM (
  SELECT c_custkey, _commit_version, unnest(names) AS column_name FROM pairs)
WHERE column_name IS NOT NULL
"""

CHANGE_COUNTS_PER_RUN_SQL = LAYER_CTES + """,
per AS (
  SELECT delivery_id, count(*) AS records, count(*) FILTER (WHERE c_custkey IS NULL) AS rejected,
         count(DISTINCT c_custkey) AS winners
  FROM bronze_rows GROUP BY delivery_id
),
ch AS (
  SELECT _commit_version AS v, count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
         count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates
  FROM feed GROUP BY 1
)
SELECT r.delivery_id, r.delivered_at, r.v AS _commit_version,
       coalesce(records, 0) AS records, coalesce(rejected, 0) AS rejected,
       coalesce(winners, 0) AS winners, coalesce(inserts, 0) AS inserts,
       coalesce(updates, 0) AS updates,
       coalesce(winners, 0) - coalesce(inserts, 0) - coalesce(updates, 0) AS unchanged
FROM runs r LEFT JOIN per USING (delivery_id) LEFT JOIN ch USING (v)
"""

REVERTED_CHANGES_SQL = LAYER_CTES + """,
imgs AS (
  SELECT *, lag(_commit_version) OVER (PARTITION BY c_custkey ORDER BY _commit_version) AS prev_v
  FROM feed WHERE _change_type IN ('insert', 'update_postimage')
)
SELECT a.c_custkey, a._commit_version, max(b._commit_version) AS reverted_to_version,
       a.source_filename
FROM imgs a JOIN imgs b ON a.c_custkey = b.c_custkey AND a.hash_value = b.hash_value
  AND b._commit_version < a.prev_v
WHERE a._change_type = 'update_postimage'
GROUP BY a.c_custkey, a._commit_version, a.source_filename
"""

STALE_RESEND_OVERWRITES_SQL = LAYER_CTES + """
SELECT source_filename, count(*) AS updates, count(DISTINCT c_custkey) AS keys FROM feed
WHERE _change_type = 'update_postimage' AND contains(source_filename, '_resend')
GROUP BY source_filename
"""

LOOKUP_KEY_SQL = LAYER_CTES + """
SELECT 'silver' AS layer, CAST(NULL AS BIGINT) AS dim_customer_id, c_custkey, c_name, c_acctbal,
       c_mktsegment, source_filename, date_added AS start_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date, true AS is_current
FROM silver WHERE c_custkey = 7
UNION ALL
SELECT 'gold', dim_customer_id, c_custkey, c_name, c_acctbal, c_mktsegment, source_filename,
       start_date, end_date, is_current
FROM gold WHERE c_custkey = 7
"""

ROWS_FROM_RUN_SQL = LAYER_CTES + """
SELECT * FROM silver WHERE date_added = (SELECT max(date_added) FROM silver)
"""

ASSIGN_SURROGATE_IDS_SQL = LAYER_CTES + """
SELECT c_custkey, start_date, dim_customer_id FROM gold
WHERE dim_customer_id > (SELECT max(dim_customer_id) FROM dim_customer_hist)
"""

CUSTOMER_HISTORY_FOR_KEYS_SQL = LAYER_CTES + """,
top AS (
  SELECT c_custkey FROM gold WHERE c_custkey <> 7 GROUP BY c_custkey
  ORDER BY count(*) DESC, c_custkey LIMIT 1
)
SELECT *, CAST(row_number() OVER (PARTITION BY c_custkey ORDER BY start_date, dim_customer_id)
               AS INTEGER) AS position
FROM gold WHERE c_custkey IN (7, 1000, 1001) OR c_custkey IN (SELECT c_custkey FROM top)
"""

CLOSED_VERSIONS_SQL = LAYER_CTES + """
SELECT *, row_number() OVER (ORDER BY c_custkey, end_date, dim_customer_id) AS position
FROM gold WHERE end_date IS NOT NULL
"""

VERSIONS_PER_KEY_SQL = LAYER_CTES + """
SELECT c_custkey, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows,
       row_number() OVER (ORDER BY count(*) DESC, c_custkey) AS rank
FROM gold GROUP BY c_custkey HAVING count(*) > 1
"""

DIM_AS_OF_TIME_SQL = LAYER_CTES + """
SELECT * FROM gold WHERE start_date <= TIMESTAMPTZ '2025-03-15 12:00:00+00'
  AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2025-03-15 12:00:00+00')
"""

SCD2_FLAG_MISMATCHES_SQL = """
SELECT count(*) FILTER (WHERE end_date IS NULL AND NOT is_current) AS open_not_current,
       count(*) FILTER (WHERE end_date IS NOT NULL AND is_current) AS closed_but_current
FROM dim_customer_hist
"""

SCD2_INTERVAL_INTEGRITY_SQL = """
WITH h AS (
  SELECT *, lead(start_date) OVER w AS next_start, lead(dim_customer_id) OVER w AS next_id,
         count(*) FILTER (WHERE is_current) OVER (PARTITION BY c_custkey) AS currents
  FROM dim_customer_hist WINDOW w AS (PARTITION BY c_custkey ORDER BY start_date, dim_customer_id)
)
SELECT c_custkey, dim_customer_id, 'multiple_current' AS issue FROM h WHERE is_current AND currents > 1
UNION ALL
SELECT c_custkey, dim_customer_id, 'gap' FROM h
WHERE next_id IS NOT NULL AND end_date IS NOT NULL AND end_date < next_start
UNION ALL
SELECT c_custkey, dim_customer_id, 'overlap' FROM h
WHERE next_id IS NOT NULL AND (end_date IS NULL OR end_date > next_start)
"""

SILVER_GOLD_RECONCILIATION_SQL = LAYER_CTES + """,
cur AS (SELECT * FROM gold WHERE is_current),
n AS (SELECT c_custkey, count(*) AS n FROM cur GROUP BY 1)
SELECT s.c_custkey,
       CASE WHEN n.n IS NULL THEN 'no_current' WHEN n.n > 1 THEN 'several_current'
            ELSE 'differs' END AS issue
FROM silver s LEFT JOIN n USING (c_custkey)
WHERE n.n IS NULL OR n.n > 1 OR EXISTS (
  SELECT 1 FROM cur c WHERE c.c_custkey = s.c_custkey AND (
    c.c_name IS DISTINCT FROM s.c_name OR c.c_address IS DISTINCT FROM s.c_address
    OR c.c_nationkey IS DISTINCT FROM s.c_nationkey OR c.c_phone IS DISTINCT FROM s.c_phone
    OR c.c_acctbal IS DISTINCT FROM s.c_acctbal OR c.c_mktsegment IS DISTINCT FROM s.c_mktsegment
    OR c.c_comment IS DISTINCT FROM s.c_comment OR c.c_email IS DISTINCT FROM s.c_email))
"""

_CONSECUTIVE = """,
pairs AS (
  SELECT *, lag(c_name) OVER w AS p_name, lag(c_address) OVER w AS p_address,
         lag(c_nationkey) OVER w AS p_nationkey, lag(c_phone) OVER w AS p_phone,
         lag(c_acctbal) OVER w AS p_acctbal, lag(c_mktsegment) OVER w AS p_mktsegment,
         lag(c_comment) OVER w AS p_comment, lag(c_email) OVER w AS p_email,
         row_number() OVER w AS pos
  FROM gold WINDOW w AS (PARTITION BY c_custkey ORDER BY start_date, dim_customer_id)
)
"""

SEGMENT_TRANSITIONS_SQL = LAYER_CTES + _CONSECUTIVE + """
SELECT p_mktsegment AS from_segment, c_mktsegment AS to_segment, count(*) AS transitions,
       count(DISTINCT c_custkey) AS customers
FROM pairs WHERE pos > 1 AND c_mktsegment IS DISTINCT FROM p_mktsegment
GROUP BY 1, 2
"""

ATTRIBUTE_CHANGE_FREQUENCY_SQL = LAYER_CTES + _CONSECUTIVE + """,
flags AS (
  SELECT c_custkey, 'c_name' AS column_name, c_name IS DISTINCT FROM p_name AS ch FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_address', c_address IS DISTINCT FROM p_address FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_nationkey', c_nationkey IS DISTINCT FROM p_nationkey FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_phone', c_phone IS DISTINCT FROM p_phone FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_acctbal', c_acctbal IS DISTINCT FROM p_acctbal FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_mktsegment', c_mktsegment IS DISTINCT FROM p_mktsegment FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_comment', c_comment IS DISTINCT FROM p_comment FROM pairs WHERE pos > 1
  UNION ALL SELECT c_custkey, 'c_email', c_email IS DISTINCT FROM p_email FROM pairs WHERE pos > 1
),
names AS (SELECT unnest(['c_name', 'c_address', 'c_nationkey', 'c_phone', 'c_acctbal',
                         'c_mktsegment', 'c_comment', 'c_email']) AS column_name)
SELECT n.column_name, count(*) FILTER (WHERE ch) AS changes,
       count(DISTINCT CASE WHEN ch THEN c_custkey END) AS keys
FROM names n LEFT JOIN flags f USING (column_name)
GROUP BY n.column_name
"""

VERSION_LIFETIME_BY_SEGMENT_SQL = LAYER_CTES + """
SELECT c_mktsegment, count(*) AS closed_versions,
       avg((epoch_us(end_date) - epoch_us(start_date)) / 86400e6) AS avg_days,
       max((epoch_us(end_date) - epoch_us(start_date)) / 86400e6) AS max_days
FROM gold WHERE end_date IS NOT NULL AND end_date >= start_date
GROUP BY c_mktsegment
"""

CURRENT_CUSTOMERS_BY_REGION_SQL = LAYER_CTES + """
SELECT coalesce(r.r_name, 'UNKNOWN') AS r_name, coalesce(n.n_name, 'UNKNOWN') AS n_name,
       count(DISTINCT g.c_custkey) AS customers, count(*) AS rows,
       coalesce(sum(g.c_acctbal), 0) AS total_acctbal, avg(g.c_acctbal) AS avg_acctbal
FROM gold g LEFT JOIN nation n ON g.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE g.is_current
GROUP BY 1, 2
"""

CHECK_NOT_NULL_SQL = LAYER_CTES + """
SELECT 'silver' AS table_name, 'c_custkey' AS column_name, count(*) FILTER (WHERE c_custkey IS NULL) AS null_count FROM silver
UNION ALL SELECT 'gold', 'dim_customer_id', count(*) FILTER (WHERE dim_customer_id IS NULL) FROM gold
UNION ALL SELECT 'gold', 'c_custkey', count(*) FILTER (WHERE c_custkey IS NULL) FROM gold
UNION ALL SELECT 'gold', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM gold
UNION ALL SELECT 'gold', 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM gold
UNION ALL SELECT 'dim_customer_hist', 'dim_customer_id', count(*) FILTER (WHERE dim_customer_id IS NULL) FROM dim_customer_hist
UNION ALL SELECT 'dim_customer_hist', 'c_custkey', count(*) FILTER (WHERE c_custkey IS NULL) FROM dim_customer_hist
UNION ALL SELECT 'dim_customer_hist', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM dim_customer_hist
UNION ALL SELECT 'dim_customer_hist', 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM dim_customer_hist
"""

CHECK_PRIMARY_KEY_SQL = LAYER_CTES + """
SELECT 'silver' AS table_name, c_custkey AS key_value, count(*) AS rows FROM silver
GROUP BY c_custkey HAVING c_custkey IS NULL OR count(*) > 1
UNION ALL
SELECT 'gold', dim_customer_id, count(*) FROM gold
GROUP BY dim_customer_id HAVING dim_customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_customer_hist', dim_customer_id, count(*) FROM dim_customer_hist
GROUP BY dim_customer_id HAVING dim_customer_id IS NULL OR count(*) > 1
"""

ORDER_LATEST_SQL = """
WITH per AS (
  SELECT o_orderkey, count(DISTINCT updated_at) AS versions,
         count(*) - count(DISTINCT (o_orderkey, o_custkey, o_orderdate, o_orderstatus,
                                    o_orderpriority, o_totalprice, updated_at)) AS repeats
  FROM order_feed GROUP BY o_orderkey
),
latest AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY updated_at DESC) = 1
)
SELECT l.o_orderkey, o_custkey, o_orderdate, o_orderstatus, o_orderpriority, o_totalprice,
       updated_at, versions, repeats
FROM latest l JOIN per USING (o_orderkey)
"""

ORDER_LATEST_VERSION_SQL = ORDER_LATEST_SQL

ORDER_FEED_DUPLICATES_SQL = """
SELECT o_orderkey, count(*) AS rows,
       count(*) - count(DISTINCT (o_orderkey, o_custkey, o_orderdate, o_orderstatus,
                                  o_orderpriority, o_totalprice, updated_at)) AS exact_repeats,
       count(DISTINCT updated_at) - 1 AS corrections
FROM order_feed GROUP BY o_orderkey HAVING count(*) > 1
"""

_FACT_CTES = LAYER_CTES + """,
ord AS (""" + ORDER_LATEST_SQL + """),
fact AS (
  SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_totalprice,
         m.dim_customer_id, m.c_mktsegment
  FROM ord o LEFT JOIN (
    SELECT o2.o_orderkey, g.dim_customer_id, g.c_mktsegment
    FROM ord o2 JOIN gold g ON g.c_custkey = o2.o_custkey AND g.start_date <= o2.o_orderdate
      AND (g.end_date IS NULL OR g.end_date > o2.o_orderdate)
    QUALIFY row_number() OVER (PARTITION BY o2.o_orderkey
                               ORDER BY g.start_date DESC, g.dim_customer_id DESC) = 1
  ) m USING (o_orderkey)
)
"""

FACT_SURROGATE_LOOKUP_SQL = _FACT_CTES + "SELECT * FROM fact"

LATE_ARRIVING_DIMENSION_ORDERS_SQL = _FACT_CTES + """
SELECT f.o_orderkey, f.o_custkey, f.o_orderdate,
       CASE WHEN f.o_custkey IS NULL THEN 'no_customer'
            WHEN k.first_start IS NULL THEN 'unknown_customer'
            WHEN k.first_start > f.o_orderdate THEN 'before_first_version'
            ELSE 'in_gap' END AS reason
FROM fact f LEFT JOIN (SELECT c_custkey, min(start_date) AS first_start FROM gold GROUP BY 1) k
  ON k.c_custkey = f.o_custkey
WHERE f.dim_customer_id IS NULL
"""

REVENUE_BY_SEGMENT_HISTORY_VS_CURRENT_SQL = _FACT_CTES + """,
cur AS (
  SELECT c_custkey, c_mktsegment AS cur_seg FROM gold WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY start_date DESC, dim_customer_id DESC) = 1
),
f2 AS (SELECT f.*, c.cur_seg FROM fact f LEFT JOIN cur c ON c.c_custkey = f.o_custkey),
h AS (SELECT c_mktsegment AS segment, sum(o_totalprice) AS rev, count(*) AS n FROM f2 GROUP BY 1),
c AS (SELECT cur_seg AS segment, sum(o_totalprice) AS rev, count(*) AS n FROM f2 GROUP BY 1)
SELECT coalesce(h.segment, c.segment) AS segment,
       coalesce(h.rev, 0) AS historical_revenue, coalesce(h.n, 0) AS historical_orders,
       coalesce(c.rev, 0) AS current_revenue, coalesce(c.n, 0) AS current_orders
FROM h FULL OUTER JOIN c ON h.segment IS NOT DISTINCT FROM c.segment
"""

EVENTS_TYPE2_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, ts, event_id, event_type FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
m AS (
  SELECT *, row_number() OVER w = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER w AS opens
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
),
v AS (
  SELECT user_id, event_type, ts AS start_ts,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST) AS INTEGER) AS version_no,
         lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST) AS end_ts
  FROM m WHERE opens
)
SELECT user_id, version_no, event_type, start_ts, end_ts, end_ts IS NULL AS is_current FROM v
"""

GOLD_REBUILD_FROM_BRONZE_SQL = GOLD_ROWS_SQL

# Every column of the four layer tables: type, whether required, default.
LAYER_CATALOG_SQL = """
SELECT * FROM (VALUES
  ('bronze', 'c_custkey', 'bigint', false, NULL),
  ('bronze', 'c_name', 'string', false, NULL),
  ('bronze', 'c_address', 'string', false, NULL),
  ('bronze', 'c_nationkey', 'int', false, NULL),
  ('bronze', 'c_phone', 'string', false, NULL),
  ('bronze', 'c_acctbal', 'double', false, NULL),
  ('bronze', 'c_mktsegment', 'string', false, NULL),
  ('bronze', 'c_comment', 'string', false, NULL),
  ('bronze', 'c_email', 'string', false, NULL),
  ('bronze', '_rescued_data', 'string', false, NULL),
  ('bronze', 'source_filename', 'string', false, NULL),
  ('bronze', 'date_added', 'timestamp', false, NULL),
  ('silver', 'c_custkey', 'bigint', true, NULL),
  ('silver', 'c_name', 'string', false, NULL),
  ('silver', 'c_address', 'string', false, NULL),
  ('silver', 'c_nationkey', 'int', false, NULL),
  ('silver', 'c_phone', 'string', false, NULL),
  ('silver', 'c_acctbal', 'double', false, NULL),
  ('silver', 'c_mktsegment', 'string', false, NULL),
  ('silver', 'c_comment', 'string', false, NULL),
  ('silver', 'c_email', 'string', false, NULL),
  ('silver', 'source_filename', 'string', false, NULL),
  ('silver', 'date_added', 'timestamp', false, NULL),
  ('silver', 'hash_value', 'string', false, NULL),
  ('change_feed', 'c_custkey', 'bigint', false, NULL),
  ('change_feed', 'c_name', 'string', false, NULL),
  ('change_feed', 'c_address', 'string', false, NULL),
  ('change_feed', 'c_nationkey', 'int', false, NULL),
  ('change_feed', 'c_phone', 'string', false, NULL),
  ('change_feed', 'c_acctbal', 'double', false, NULL),
  ('change_feed', 'c_mktsegment', 'string', false, NULL),
  ('change_feed', 'c_comment', 'string', false, NULL),
  ('change_feed', 'c_email', 'string', false, NULL),
  ('change_feed', 'source_filename', 'string', false, NULL),
  ('change_feed', 'date_added', 'timestamp', false, NULL),
  ('change_feed', 'hash_value', 'string', false, NULL),
  ('change_feed', '_change_type', 'string', false, NULL),
  ('change_feed', '_commit_version', 'bigint', false, NULL),
  ('change_feed', '_commit_timestamp', 'timestamp', false, NULL),
  ('gold', 'dim_customer_id', 'bigint', true, NULL),
  ('gold', 'c_custkey', 'bigint', true, NULL),
  ('gold', 'c_name', 'string', false, NULL),
  ('gold', 'c_address', 'string', false, NULL),
  ('gold', 'c_nationkey', 'int', false, NULL),
  ('gold', 'c_phone', 'string', false, NULL),
  ('gold', 'c_acctbal', 'double', false, NULL),
  ('gold', 'c_mktsegment', 'string', false, NULL),
  ('gold', 'c_comment', 'string', false, NULL),
  ('gold', 'c_email', 'string', false, NULL),
  ('gold', 'source_filename', 'string', false, NULL),
  ('gold', 'start_date', 'timestamp', true, NULL),
  ('gold', 'end_date', 'timestamp', false, NULL),
  ('gold', 'is_current', 'boolean', true, 'true')
) AS t(layer, column_name, data_type, required, default_value)
"""

EXPORT_CSV_CHUNKS_SQL = LAYER_CTES + """
SELECT c_custkey, CAST((rn - 1) // 10 + 1 AS BIGINT) AS chunk_no,
       CAST((rn - 1) % 10 + 1 AS INTEGER) AS row_in_chunk
FROM (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS rn FROM silver)
"""

SILVER_UPSERT_SAFE_HASH_SQL = SAFE_LAYER_CTES + "SELECT * FROM silver"

# Versions that runs opened, with the run of their source file.
_OPENED = """,
opened_by AS (
  SELECT g.*, r.v, r.delivery_id
  FROM gold g JOIN landing_files f ON f.file_name = g.source_filename JOIN runs r USING (delivery_id)
  WHERE dim_customer_id > (SELECT coalesce(max(dim_customer_id), 0) FROM dim_customer_hist)
)"""

GOLD_CHANGES_PER_RUN_SQL = LAYER_CTES + _OPENED + """,
closers AS (
  SELECT g.dim_customer_id, min(n.v) AS v
  FROM gold g JOIN opened_by n ON n.c_custkey = g.c_custkey AND n.start_date = g.end_date
  LEFT JOIN opened_by own ON own.dim_customer_id = g.dim_customer_id
  WHERE n.v > coalesce(own.v, 0) GROUP BY 1
)
SELECT r.delivery_id, r.v AS _commit_version, r.delivered_at,
       (SELECT count(*) FROM opened_by o WHERE o.v = r.v) AS opened,
       (SELECT count(DISTINCT c_custkey) FROM opened_by o WHERE o.v = r.v) AS keys,
       (SELECT count(*) FROM closers c WHERE c.v = r.v) AS closed
FROM runs r
"""

_HALF = "(SELECT (count(*) + 1) // 2 FROM runs)"

DIM_AS_OF_VERSION_SQL = LAYER_CTES.replace(
    "FROM hist_current WHERE c_custkey IN (SELECT c_custkey FROM feed)",
    "FROM hist_current WHERE c_custkey IN (SELECT c_custkey FROM feed WHERE _commit_version <= "
    + _HALF + ")").replace(
    "FROM feed WHERE _change_type IN ('insert', 'update_postimage')\n),\ngold_marked",
    "FROM feed WHERE _change_type IN ('insert', 'update_postimage') AND _commit_version <= "
    + _HALF + "\n),\ngold_marked") + "SELECT * FROM gold"

CUSTOMER_CHANGE_LATENCY_SQL = LAYER_CTES + _OPENED + """,
lat AS (
  SELECT v, (epoch_us(start_date) - epoch_us(strptime(regexp_extract(source_filename,
             'customer_([0-9]{8}_[0-9]{6})', 1) || '+0000', '%Y%m%d_%H%M%S%z'))) / 3.6e9 AS h
  FROM opened_by
)
SELECT r.delivery_id, r.v AS _commit_version, r.delivered_at, count(*) AS versions,
       avg(h) AS avg_latency_hours, max(h) AS max_latency_hours
FROM lat JOIN runs r USING (v)
GROUP BY r.delivery_id, r.v, r.delivered_at
"""

MONTHLY_CUSTOMER_SNAPSHOT_SQL = LAYER_CTES + """,
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)) AS snapshot_at,
         min(start_date) AS first_start
  FROM gold
),
valid AS (
  SELECT m.snapshot_at, g.*, row_number() OVER (PARTITION BY m.snapshot_at, c_custkey
                                                ORDER BY start_date DESC, dim_customer_id DESC) AS newest
  FROM gold g JOIN months m ON g.start_date <= m.snapshot_at AND (g.end_date IS NULL OR g.end_date > m.snapshot_at)
  WHERE m.snapshot_at >= m.first_start
)
SELECT snapshot_at, coalesce(r_name, 'UNKNOWN') AS r_name, c_mktsegment, count(*) AS customers,
       coalesce(sum(c_acctbal), 0) AS total_acctbal
FROM valid LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
WHERE newest = 1 GROUP BY 1, 2, 3
"""

SILVER_GOLD_AS_OF_RECONCILIATION_SQL = LAYER_CTES + """,
versions AS (SELECT DISTINCT _commit_version AS upto, _commit_timestamp AS stamp FROM feed),
silver_then AS (
  SELECT upto, stamp, f.* FROM versions JOIN feed f
    ON f._commit_version <= upto AND f._change_type IN ('insert', 'update_postimage')
  QUALIFY row_number() OVER (PARTITION BY upto, c_custkey ORDER BY f._commit_version DESC) = 1
),
opened_then AS (
  SELECT upto, g.* FROM versions JOIN (
    SELECT gold.*, runs.v AS run FROM gold JOIN runs ON delivered_at = start_date
    WHERE dim_customer_id > (SELECT max(dim_customer_id) FROM dim_customer_hist)) g ON g.run <= upto
  QUALIFY row_number() OVER (PARTITION BY upto, c_custkey ORDER BY g.run DESC) = 1
),
current_then AS (
  SELECT upto, c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, c_email
  FROM opened_then
  UNION ALL
  SELECT upto, c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, NULL
  FROM versions JOIN dim_customer_hist h ON is_current
  WHERE NOT EXISTS (SELECT 1 FROM opened_then o WHERE o.upto = versions.upto AND o.c_custkey = h.c_custkey)
),
compared AS (
  SELECT s.upto, s.stamp, s.c_custkey, count(c.upto) AS n,
         bool_or((c.c_name, c.c_address, c.c_nationkey, c.c_phone, c.c_acctbal, c.c_mktsegment, c.c_comment, c.c_email)
                 IS DISTINCT FROM
                 (s.c_name, s.c_address, s.c_nationkey, s.c_phone, s.c_acctbal, s.c_mktsegment, s.c_comment, s.c_email)) AS other
  FROM silver_then s LEFT JOIN current_then c ON c.upto = s.upto AND c.c_custkey = s.c_custkey
  GROUP BY ALL
)
SELECT upto AS _commit_version, stamp AS _commit_timestamp, count(*) AS silver_keys,
       count(*) FILTER (WHERE n = 1 AND NOT other) AS matching, count(*) FILTER (WHERE n = 0) AS no_current,
       count(*) FILTER (WHERE n > 1) AS several_current, count(*) FILTER (WHERE n = 1 AND other) AS differs
FROM compared GROUP BY ALL
"""

CHECK_NAMED_TABLES_SQL = LAYER_CTES + """,
checks AS (
  SELECT 'bronze.customer_raw' AS table_name, 'missing_lineage' AS check_name, count(*) AS rows,
         count(*) FILTER (WHERE source_filename IS NULL OR date_added IS NULL) AS faults FROM bronze_rows
  UNION ALL SELECT 'silver.customer', 'repeated_key', count(*),
         (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY c_custkey HAVING count(*) > 1)) FROM silver
  UNION ALL SELECT 'silver.customer', 'missing_hash', count(*), count(*) FILTER (WHERE hash_value IS NULL) FROM silver
  UNION ALL SELECT 'gold.dim_customer', 'open_not_current', count(*),
         count(*) FILTER (WHERE end_date IS NULL AND NOT is_current) FROM gold
  UNION ALL SELECT 'gold.dim_customer', 'closed_but_current', count(*),
         count(*) FILTER (WHERE end_date IS NOT NULL AND is_current) FROM gold
  UNION ALL SELECT 'gold.dim_customer', 'not_one_current', count(*),
         (SELECT count(*) FROM (SELECT 1 FROM gold GROUP BY c_custkey HAVING count(*) FILTER (WHERE is_current) <> 1)) FROM gold
)
SELECT *, faults = 0 AS passed FROM checks
"""

# The dimension is worked out twice, from all records and without those of resent files; ids carry over by run.
WITHDRAW_RESENT_FILES_SQL = f"""
WITH resent AS (SELECT file_name FROM ({RESENT_FILES_SQL})),
kept_records AS (SELECT * FROM customer_landing WHERE file_name NOT IN (FROM resent)),
before_ AS (SELECT * FROM ({GOLD_ROWS_SQL})),
after_ AS (SELECT * FROM ({GOLD_ROWS_SQL.replace("customer_landing", "kept_records")})),
load_runs AS (SELECT delivery_id, row_number() OVER (ORDER BY min(delivered_at), delivery_id) AS run
              FROM landing_files GROUP BY delivery_id),
run_of AS (SELECT file_name AS source_filename, run FROM landing_files JOIN load_runs USING (delivery_id)),
bounds AS (SELECT (SELECT coalesce(max(dim_customer_id), 0) FROM dim_customer_hist) AS old,
                  (SELECT coalesce(max(dim_customer_id), 0) FROM before_) AS used),
matched AS (
  SELECT a.*, r.run, b.dim_customer_id AS kept_id
  FROM (SELECT * FROM after_ WHERE dim_customer_id > (SELECT old FROM bounds)) a JOIN run_of r USING (source_filename)
  LEFT JOIN (SELECT c_custkey, run, dim_customer_id FROM before_ JOIN run_of USING (source_filename)
             WHERE dim_customer_id > (SELECT old FROM bounds)) b USING (c_custkey, run)
)
SELECT * FROM after_ WHERE dim_customer_id <= (SELECT old FROM bounds)
UNION ALL BY NAME
SELECT * EXCLUDE (run, kept_id) REPLACE (coalesce(kept_id, (SELECT used FROM bounds)
         + row_number() OVER (PARTITION BY kept_id IS NULL ORDER BY run, c_custkey)) AS dim_customer_id)
FROM matched
"""
