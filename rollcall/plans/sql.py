"""Reference SQL for the report and audit jobs, in DuckDB's dialect.

Each constant states, over views named after the tables of a table folder,
what the job of the same name returns. The test suite runs them against the
same Parquet files and compares results.
"""

# Account type of a stored row at 2023-12-15 00:00 UTC (inactivity cutoff
# 180 days earlier, 1687046400).
USER_TYPE = """CASE WHEN deactivated = 'deleted' THEN 3
     WHEN deactivated IS NOT NULL THEN 4
     WHEN photos IS NOT NULL AND len(photos) > 3
          AND 10 * len(list_filter(photos, lambda t: t <= list_min(photos) + 3600)) > 7 * len(photos) THEN 2
     WHEN struct_extract(last_seen, 'time') < 1687046400 THEN 1
     ELSE 0 END"""

EXTENDED = f"""SELECT id, city, country, first_name, last_name,
       CAST(struct_extract(last_seen, 'platform') AS INTEGER) AS platform, is_closed,
       CAST({USER_TYPE} AS INTEGER) AS user_type
FROM account_shards"""

TYPE_DISTRIBUTION = f"""SELECT t.type, CAST(count(DISTINCT e.id) AS BIGINT) AS amount
FROM ({EXTENDED}) e JOIN type_labels t USING (user_type)
GROUP BY t.type"""

TYPE_BY_CITY = f"""SELECT c.title, t.type, CAST(count(DISTINCT e.id) AS BIGINT) AS amount
FROM ({EXTENDED}) e
JOIN city_labels c ON c.city_id = struct_extract(e.city, 'id')
JOIN type_labels t ON t.user_type = e.user_type
GROUP BY c.title, t.type"""

PLATFORM_DISTRIBUTION = """SELECT p.platform_name, CAST(count(DISTINCT a.id) AS BIGINT) AS amount
FROM account_shards a JOIN platform_labels p ON p.platform = struct_extract(a.last_seen, 'platform')
GROUP BY p.platform_name
ORDER BY amount DESC, platform_name"""

PLATFORM_CODES = """SELECT CAST(struct_extract(last_seen, 'platform') AS INTEGER) AS platform,
       CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards GROUP BY 1 ORDER BY amount DESC, platform NULLS LAST"""

TOP_CITIES = """WITH ranked AS (
  SELECT struct_extract(city, 'id') AS city_id, count(DISTINCT id) AS n
  FROM account_shards GROUP BY 1 ORDER BY n DESC, city_id NULLS LAST LIMIT 10)
SELECT c.title, CAST(r.n AS BIGINT) AS number_of_users
FROM ranked r JOIN city_labels c ON c.city_id = r.city_id
ORDER BY number_of_users DESC, title"""

PRIVACY_SPLIT = """SELECT is_closed, CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards WHERE deactivated IS NULL OR deactivated = ''
GROUP BY is_closed"""

NAMESAKE_COUNT = """SELECT CAST(count(DISTINCT id) AS BIGINT) AS "Amount"
FROM account_shards WHERE first_name = 'Mirela' AND last_name = 'Tovan'"""

TOP_LAST_NAMES = """SELECT last_name, CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards WHERE deactivated IS NULL AND last_name IS NOT NULL
GROUP BY last_name ORDER BY amount DESC, last_name LIMIT 10"""

TOP_FIRST_NAMES = """SELECT first_name, CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards WHERE deactivated IS NULL AND first_name IS NOT NULL AND first_name <> 'DELETED'
GROUP BY first_name ORDER BY amount DESC, first_name LIMIT 10"""

PHOTOS_PER_YEAR = """SELECT CAST(floor(t / 31536000) + 1970 AS BIGINT) AS year, CAST(count(*) AS BIGINT) AS photos_amount
FROM (SELECT unnest(photos) AS t FROM account_shards WHERE photos IS NOT NULL)
WHERE t IS NOT NULL
GROUP BY 1 ORDER BY 1"""

ACCOUNTS_WITHOUT_PHOTOS = """SELECT CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards WHERE deactivated IS NULL AND coalesce(len(photos), 0) = 0"""

RECENT_VISITORS = """SELECT CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards WHERE struct_extract(last_seen, 'time') >= 1617840000"""

RECENT_VISITORS_BY_TYPE = f"""WITH recent AS (
  SELECT DISTINCT id FROM account_shards WHERE struct_extract(last_seen, 'time') >= 1617840000)
SELECT t.type, CAST(count(DISTINCT e.id) AS BIGINT) AS amount
FROM ({EXTENDED}) e JOIN recent r ON r.id = e.id JOIN type_labels t ON t.user_type = e.user_type
GROUP BY t.type"""

CLASSIFY_ACCOUNTS = f"""SELECT id, shard, CAST({USER_TYPE} AS INTEGER) AS user_type FROM account_shards"""

DEACTIVATION_STATUS = """SELECT id, deactivated,
       CAST(CASE WHEN deactivated = 'deleted' THEN 3 WHEN deactivated IS NOT NULL THEN 4 END AS INTEGER) AS status
FROM account_shards"""

PHOTO_BURST = """SELECT id, CAST(len(photos) AS INTEGER) AS n_photos,
       coalesce(photos IS NOT NULL AND len(photos) > 3
         AND 10 * len(list_filter(photos, lambda t: t <= list_min(photos) + 3600)) > 7 * len(photos), false) AS burst
FROM account_shards"""

INACTIVE_FLAG = """SELECT id, struct_extract(last_seen, 'time') AS last_seen_time,
       coalesce(struct_extract(last_seen, 'time') < 1687046400, false) AS inactive
FROM account_shards"""

LAST_PLATFORM = """SELECT id, CAST(struct_extract(last_seen, 'platform') AS INTEGER) AS platform FROM account_shards"""

EXTEND_ACCOUNTS = EXTENDED

CONFLICTING_ACCOUNT_TYPES = f"""SELECT id, list_sort(list(DISTINCT user_type)) AS types
FROM (SELECT id, CAST({USER_TYPE} AS INTEGER) AS user_type FROM account_shards)
GROUP BY id HAVING count(DISTINCT user_type) > 1"""

LABEL_TABLES = """SELECT 'type' AS kind, CAST(user_type AS INTEGER) AS code, type AS label FROM type_labels
UNION ALL SELECT 'city', CAST(city_id AS INTEGER), title FROM city_labels
UNION ALL SELECT 'platform', CAST(platform AS INTEGER), platform_name FROM platform_labels"""

COVERAGE_COUNTS = """WITH r AS (SELECT max(id) AS hi FROM account_shards),
p AS (SELECT count(DISTINCT id) AS present FROM account_shards, r WHERE id BETWEEN 1 AND r.hi)
SELECT CAST(r.hi - p.present AS BIGINT) AS missing, CAST(p.present AS BIGINT) AS present FROM r, p"""

COVERAGE_BY_BATCH = """WITH r AS (SELECT max(id) AS hi FROM account_shards),
b AS (SELECT b AS batch_no, 1 + 100008 * b AS lo, least(100008 * (b + 1), r.hi) AS hi
      FROM r, range(0, (r.hi + 100007) // 100008) t(b)),
p AS (SELECT (id - 1) // 100008 AS batch_no, count(DISTINCT id) AS present
      FROM account_shards, r WHERE id BETWEEN 1 AND r.hi GROUP BY 1)
SELECT b.batch_no, b.lo, b.hi, CAST(coalesce(p.present, 0) AS BIGINT) AS present,
       CAST(b.hi - b.lo + 1 - coalesce(p.present, 0) AS BIGINT) AS missing
FROM b LEFT JOIN p USING (batch_no)"""

MISSING_IDS = """WITH r AS (SELECT max(id) AS hi FROM account_shards)
SELECT t.id FROM r, range(1, r.hi + 1) t(id)
WHERE t.id NOT IN (SELECT id FROM account_shards WHERE id IS NOT NULL)
ORDER BY t.id"""

MISSING_ID_RANGES = f"""WITH m AS ({MISSING_IDS}),
g AS (SELECT id, id - row_number() OVER (ORDER BY id) AS grp FROM m)
SELECT min(id) AS first_id, max(id) AS last_id, CAST(count(*) AS BIGINT) AS length FROM g GROUP BY grp"""

BACKFILL_REQUESTS = f"""WITH m AS ({MISSING_IDS}),
p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM m)
SELECT pos // 24 AS request_no, list(id ORDER BY id) AS ids FROM p GROUP BY 1"""

ID_RANGE = """SELECT t.id FROM (SELECT max(id) AS hi FROM account_shards) r, range(1, r.hi + 2) t(id)"""

SHARD_INVENTORY = """SELECT shard, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
  min(id) AS min_id, max(id) AS max_id,
  CAST(sum(CASE WHEN (f = 0 AND l = 0) OR id < f OR id > l THEN 1 ELSE 0 END) AS BIGINT) AS outside_name
FROM (SELECT *, CAST(regexp_extract(shard, 'data_(-?[0-9]+)_(-?[0-9]+)_([0-9]+)$', 1) AS BIGINT) AS f,
             CAST(regexp_extract(shard, 'data_(-?[0-9]+)_(-?[0-9]+)_([0-9]+)$', 2) AS BIGINT) AS l
      FROM account_shards)
GROUP BY shard"""

DUPLICATE_ACCOUNT_IDS = """SELECT id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (id, city, country, first_name, last_name, last_seen, can_access_closed, is_closed, photos, deactivated)) AS BIGINT) AS variants,
  CAST(count(DISTINCT shard) AS BIGINT) AS shards
FROM account_shards GROUP BY id HAVING count(*) > 1"""

FETCH_OUTCOME_SUMMARY = """SELECT status, attempts, CAST(count(*) AS BIGINT) AS responses,
  CAST(count(DISTINCT request_no) AS BIGINT) AS requests, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM api_responses GROUP BY status, attempts"""

SERVICE_RANGE = "(SELECT max(id) AS hi FROM service_profiles)"

GROUP_REQUESTS = f"""SELECT (t.id - 1) // 24 AS request_no, list(t.id ORDER BY t.id) AS ids
FROM {SERVICE_RANGE} r, range(1, r.hi + 1) t(id)
GROUP BY 1"""

PLAN_BATCHES = f"""SELECT (t.id - 1) // 100008 AS batch_no, min(t.id) AS lo, max(t.id) AS hi,
  CAST(count(DISTINCT (t.id - 1) // 24) AS INTEGER) AS n_requests
FROM {SERVICE_RANGE} r, range(1, r.hi + 1) t(id) GROUP BY 1"""

ASSIGN_SLOTS = f"""WITH q AS (SELECT DISTINCT (t.id - 1) // 24 AS request_no FROM {SERVICE_RANGE} r, range(1, r.hi + 1) t(id)),
b AS (SELECT request_no, request_no // 4167 AS batch_no FROM q),
n AS (SELECT batch_no, min(request_no) AS first_no, count(*) AS n FROM b GROUP BY 1)
SELECT b.request_no, b.batch_no, CAST(((b.request_no - n.first_no + 1) * 4 - 1) // n.n AS INTEGER) AS slot
FROM b JOIN n USING (batch_no)"""

REQUEST_URLS = f"""SELECT request_no,
  'https://api.example.test/method/execute.getUsersData?v=5.199&user_ids=' || string_agg(CAST(id AS VARCHAR), ',' ORDER BY id)
  || '&fields=last_seen,city,country' AS url
FROM (SELECT t.id, (t.id - 1) // 24 AS request_no FROM {SERVICE_RANGE} r, range(1, r.hi + 1) t(id))
GROUP BY request_no"""

VALID_ID_LINES = """SELECT source_file, line_no, CAST(t AS BIGINT) AS id
FROM (SELECT source_file, line_no, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t FROM id_list_lines)
WHERE regexp_full_match(t, '[+-]?[0-9]{1,18}')"""

READ_ID_LIST = VALID_ID_LINES

GROUP_ID_LIST = f"""WITH p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM ({VALID_ID_LINES}))
SELECT pos // 24 AS request_no, list(id ORDER BY id) AS ids FROM p GROUP BY 1"""

CLEANED_PROFILES = """WITH ph AS (SELECT owner_id, list_sort(list(date)) AS dates FROM service_photos WHERE album_id = 'profile' GROUP BY owner_id)
SELECT p.id,
  CASE WHEN p.city IS NULL THEN NULL ELSE struct_pack(id := struct_extract(p.city, 'id'), title := CAST(NULL AS VARCHAR)) END AS city,
  CASE WHEN p.country IS NULL THEN NULL ELSE struct_pack(id := struct_extract(p.country, 'id'), title := CAST(NULL AS VARCHAR)) END AS country,
  CASE WHEN p.first_name IN ('', 'DELETED') THEN NULL ELSE p.first_name END AS first_name,
  CASE WHEN p.last_name IN ('', 'DELETED') THEN NULL ELSE p.last_name END AS last_name,
  p.last_seen, p.can_access_closed, p.is_closed,
  CASE WHEN p.has_photo_list THEN coalesce(ph.dates, CAST([] AS BIGINT[])) END AS photos,
  p.deactivated
FROM service_profiles p LEFT JOIN ph ON ph.owner_id = p.id"""

INGEST_RANGE = CLEANED_PROFILES

BACKFILL_IDS = f"""WITH c AS ({CLEANED_PROFILES})
SELECT c.* FROM ({VALID_ID_LINES}) l JOIN c ON c.id = l.id"""

REPAIR_UNTIL_COMPLETE = """WITH r AS (SELECT greatest((SELECT max(id) FROM account_shards), (SELECT max(id) FROM service_profiles)) AS hi)
SELECT t.id FROM r, range(1, r.hi + 1) t(id)
WHERE t.id NOT IN (SELECT id FROM account_shards) AND t.id NOT IN (SELECT id FROM service_profiles)
ORDER BY t.id"""

STORED_ROWS = """SELECT id, city, country, first_name, last_name, last_seen, can_access_closed, is_closed, photos, deactivated
FROM account_shards"""

SCAN_TYPED = STORED_ROWS

REGISTER_VIEWS = STORED_ROWS

WRITE_TABLE = "SELECT * FROM account_shards"

SCAN_SHARDS = WRITE_TABLE

CONSOLIDATE_SHARDS = f"{STORED_ROWS} WHERE id < 837015103"

COMPACT_BATCHES = f"{STORED_ROWS} WHERE shard NOT LIKE 'data\\_0\\_0\\_%' ESCAPE '\\'"

WRITE_ID_LIST = """SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS line_no, CAST(id AS VARCHAR) AS line
FROM (SELECT DISTINCT id FROM account_shards)"""

TYPE_CHANGES = f"""WITH t AS (
  SELECT id, CAST(regexp_extract(shard, '_([0-9]+)/?$', 1) AS BIGINT) AS stamp, CAST({USER_TYPE} AS INTEGER) AS user_type
  FROM account_shards),
p AS (SELECT id, min(stamp) AS s0, max(stamp) AS s1 FROM t GROUP BY id HAVING min(stamp) < max(stamp)),
f AS (SELECT t.id, min(t.user_type) AS ft FROM t JOIN p ON t.id = p.id AND t.stamp = p.s0 GROUP BY t.id),
l AS (SELECT t.id, max(t.user_type) AS lt FROM t JOIN p ON t.id = p.id AND t.stamp = p.s1 GROUP BY t.id)
SELECT a.type AS from_type, b.type AS to_type, CAST(count(*) AS BIGINT) AS amount
FROM f JOIN l USING (id) JOIN type_labels a ON a.user_type = f.ft JOIN type_labels b ON b.user_type = l.lt
GROUP BY 1, 2"""

LAST_SEEN_AGE = """SELECT CASE WHEN struct_extract(last_seen, 'time') IS NOT NULL
    THEN CAST(floor(greatest(1702598400 - struct_extract(last_seen, 'time'), 0) / 2592000) AS BIGINT) END AS months_since_seen,
  CAST(count(DISTINCT id) AS BIGINT) AS amount
FROM account_shards GROUP BY 1 ORDER BY 1 NULLS LAST"""

STALE_ROWS_BY_SHARD = """SELECT shard, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE stale) AS BIGINT) AS stale,
  CAST(count(DISTINCT CASE WHEN stale THEN id END) AS BIGINT) AS stale_ids
FROM (SELECT shard, id, coalesce(struct_extract(last_seen, 'time')
        < CAST(floor(CAST(regexp_extract(shard, '_([0-9]+)/?$', 1) AS BIGINT) / 1000) AS BIGINT) - 15552000, false) AS stale
      FROM account_shards)
GROUP BY shard"""

SUPERSEDED_IDS_BY_SHARD = """WITH t AS (
  SELECT DISTINCT id, shard, CAST(regexp_extract(shard, '_([0-9]+)/?$', 1) AS BIGINT) AS stamp FROM account_shards),
m AS (SELECT id, max(stamp) AS newest FROM t GROUP BY id)
SELECT shard, CAST(count(*) AS BIGINT) AS ids, CAST(count(*) FILTER (WHERE stamp < newest) AS BIGINT) AS superseded_ids
FROM t JOIN m USING (id) GROUP BY shard"""

EXTENDED_TABLE_REPORTS = f"""SELECT 'type_distribution' AS report, CAST(NULL AS VARCHAR) AS label, type, amount FROM ({TYPE_DISTRIBUTION})
UNION ALL SELECT 'type_by_city', title, type, amount FROM ({TYPE_BY_CITY})
UNION ALL SELECT 'platform_distribution', platform_name, NULL, amount FROM ({PLATFORM_DISTRIBUTION})
UNION ALL SELECT 'recent_visitors_by_type', NULL, type, amount FROM ({RECENT_VISITORS_BY_TYPE})"""

REPORTS_BY_SHARD = EXTENDED_TABLE_REPORTS

CONFLICTING_TYPE_SUMMARY = f"""WITH t AS (SELECT DISTINCT id, user_type FROM ({EXTENDED}))
SELECT a.user_type AS type_a, b.user_type AS type_b, CAST(count(*) AS BIGINT) AS ids
FROM t a JOIN t b ON a.id = b.id AND a.user_type < b.user_type GROUP BY 1, 2"""

RUN = "CAST(regexp_extract(shard, '_([0-9]+)/?$', 1) AS BIGINT)"

ACCOUNT_VERSIONS = f"""WITH v AS (
  SELECT id, city, country, first_name, last_name, last_seen, can_access_closed, is_closed, photos, deactivated,
    min({RUN}) AS first_run, max({RUN}) AS last_run
  FROM account_shards GROUP BY ALL)
SELECT *, last_run = max(last_run) OVER (PARTITION BY id) AS current FROM v"""

TYPE_HISTORY = f"""WITH s AS (SELECT *, {RUN} AS stored FROM account_shards),
r AS (SELECT DISTINCT stored AS run FROM s),
m AS (SELECT r.run, s.id, max(s.stored) AS stored FROM r JOIN s ON s.stored <= r.run GROUP BY 1, 2),
c AS (SELECT m.run, s.* FROM m JOIN s ON s.id = m.id AND s.stored = m.stored)
SELECT c.run, t.type, CAST(count(DISTINCT c.id) AS BIGINT) AS amount
FROM (SELECT run, id, {USER_TYPE.replace("1687046400", "run // 1000 - 15552000")} AS user_type FROM c) c
JOIN type_labels t USING (user_type) GROUP BY 1, 2"""

REPAIR_AND_EXTEND = f"""WITH c AS ({CLEANED_PROFILES}),
account_rows AS ({STORED_ROWS}
  UNION ALL SELECT * FROM c WHERE id >= 1 AND id NOT IN (SELECT id FROM account_shards))
{EXTENDED.replace("account_shards", "account_rows")} WHERE id < 837015103"""

RECHECK_LIVE_ACCOUNTS = f"""WITH s AS (SELECT id, deactivated, {RUN} AS run FROM account_shards),
live AS (SELECT DISTINCT s.id FROM s JOIN (SELECT id, max(run) AS run FROM s GROUP BY id) m ON m.id = s.id AND m.run = s.run
         WHERE s.deactivated IS NULL)
SELECT live.id, CAST(CASE WHEN p.deactivated = 'deleted' THEN 3 WHEN p.deactivated IS NOT NULL THEN 4 END AS INTEGER) AS status
FROM live LEFT JOIN service_profiles p ON p.id = live.id
WHERE p.id IS NULL OR p.deactivated IS NOT NULL"""

BACKFILL_RESULTS = f"""WITH l AS (
  SELECT DISTINCT CAST(regexp_extract(source_file, '^non-existing_([0-9]+)/[^/]+$', 1) AS BIGINT) AS list_run, id
  FROM ({VALID_ID_LINES}) WHERE regexp_matches(source_file, '^non-existing_[0-9]+/[^/]+$')),
f AS (SELECT id, min({RUN}) AS run FROM account_shards GROUP BY id)
SELECT list_run, CAST(count(*) AS BIGINT) AS ids,
  CAST(count(*) FILTER (WHERE f.run <= list_run) AS BIGINT) AS known,
  CAST(count(*) FILTER (WHERE f.run > list_run) AS BIGINT) AS recovered,
  CAST(count(*) FILTER (WHERE f.run IS NULL) AS BIGINT) AS missing
FROM l LEFT JOIN f USING (id) GROUP BY list_run"""

RETIRE_SHARDS = """WITH r AS (SELECT *, regexp_full_match(shard, 'data_0_0_[0-9]+') AS copy FROM account_shards),
c AS (SELECT shard, copy,
    count(*) FILTER (WHERE copy) OVER record < count(*) FILTER (WHERE NOT copy) OVER record AS uncovered
  FROM r WINDOW record AS (PARTITION BY id, city, country, first_name, last_name, last_seen, can_access_closed, is_closed,
    photos, deactivated))
SELECT shard, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE uncovered) AS BIGINT) AS uncovered,
  count(*) FILTER (WHERE uncovered) = 0 AS retired
FROM c WHERE NOT copy GROUP BY shard"""
