"""DuckDB SQL stating what the plans return, used to test them.

Each constant is one SELECT over the Parquet tables registered as views
under their table names.  They share the CTEs below: distinct records,
strict validation, scoring per title in seq order.  They are slow,
single-machine statements of the result, not an execution path.
"""

from __future__ import annotations

# Snapshot fields and the nine weighted counters, in schema order.
_COUNTERS = ("awaiting", "watching", "seen", "short_comment_count", "comment_count",
             "comment_reply_count", "comment_usefulness_count", "comment_share_count",
             "comment_collect_count")
_WEIGHTS = (1, 2, 3, 4, 4, 3, 1, 2, 3)
_TEXT_FIELDS = ("id", "time", "title", "score", *_COUNTERS, "short_comment_like_count")


def _int32(name: str) -> str:
    t, s = f"{name}_t", f"{name}_s"
    ok = (f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+')))"
          f" AND TRY_CAST({s} AS BIGINT) BETWEEN -2147483648 AND 2147483647")
    return f"CASE WHEN {ok} THEN TRY_CAST({s} AS BIGINT) END"


_FIELD_COLS = ",\n    ".join(
    f"CASE WHEN is_object THEN json_type(value, '$.{f}') END AS {f}_t,\n"
    f"    CASE WHEN is_object THEN json_extract_string(value, '$.{f}') END AS {f}_s"
    for f in _TEXT_FIELDS)

_TYPED_COLS = ",\n    ".join(f"{_int32(c)} AS {c}" for c in ("time", *_COUNTERS, "short_comment_like_count"))

_BAD_COUNTER = " OR ".join(f"{c} IS NULL" for c in _COUNTERS)
_RAW_HEAT = " + ".join(f"{w} * {c}" for w, c in zip(_WEIGHTS, _COUNTERS))

RECORDS_CTE = """records AS (
  SELECT seq, any_value(value) AS value, any_value(arrival_ts) AS arrival_ts,
         any_value(msg_key) AS msg_key, count(*) AS copies
  FROM snapshot_messages GROUP BY seq
)"""

PARSED_CTE = f"""parsed AS (
  SELECT seq, value, arrival_ts, msg_key, copies,
    coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
  FROM records
),
fields AS (
  SELECT seq, value, arrival_ts, msg_key, copies, is_object,
    {_FIELD_COLS}
  FROM parsed
),
typed AS (
  SELECT seq, value, arrival_ts, is_object, copies,
    id_s AS id, title_s AS title, score_s AS score,
    coalesce((id_t = 'VARCHAR' AND id_s <> '') OR id_t IN ('BIGINT', 'UBIGINT'), false) AS id_ok,
    {_TYPED_COLS}
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_object'
         WHEN NOT id_ok THEN 'bad_id'
         WHEN time IS NULL THEN 'bad_time'
         WHEN {_BAD_COUNTER} THEN 'bad_counter' END AS reason
  FROM typed
),
valid AS (
  SELECT seq, arrival_ts, id, time, title, score, {", ".join(_COUNTERS)}, short_comment_like_count,
         ({_RAW_HEAT}) AS raw_heat,
         short_comment_count + comment_count AS comment_total
  FROM classified WHERE reason IS NULL
)"""

SCORED_CTE = """scored AS (
  SELECT *, raw_heat * decay + heat_delta AS total_heat FROM (
    SELECT *,
      coalesce(raw_heat - lag(raw_heat) OVER w, 0) AS heat_delta,
      exp(-8 * (time - first_value(time) OVER w) / 864000.0) AS decay,
      row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AS is_last
    FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq)
  )
),
latest AS (SELECT * FROM scored WHERE is_last)"""

_BASE = f"WITH {RECORDS_CTE},\n{PARSED_CTE}"
_SCORED = f"{_BASE},\n{SCORED_CTE}"

_HOUR = "time_bucket(INTERVAL 1 HOUR, arrival_ts)"
_DAY = "CAST(timezone('UTC', arrival_ts) AS DATE)"

VALID_SNAPSHOTS_SQL = f"""{_BASE}
SELECT seq, id, time, title, score, {", ".join(_COUNTERS)}, short_comment_like_count FROM valid"""

SNAPSHOT_REJECTS_SQL = f"""{_BASE}
SELECT seq, value, reason FROM classified WHERE reason IS NOT NULL"""

PARSE_SNAPSHOTS_SQL = f"""{_BASE}
SELECT seq, is_object, {", ".join(f"{f}_s AS {f}" for f in _TEXT_FIELDS)} FROM fields"""

SCORED_SNAPSHOTS_SQL = f"""{_SCORED}
SELECT seq, id, time, raw_heat, heat_delta, decay, total_heat, comment_total FROM scored"""

LATEST_HEAT_SQL = f"""{_SCORED}
SELECT id, seq, time, title, score, awaiting, watching, seen, comment_total, raw_heat, heat_delta,
       decay, total_heat FROM latest"""

HEAT_WITH_CATALOGUE_SQL = f"""{_SCORED}
SELECT l.id, l.total_heat, l.raw_heat, l.title, t.title_id IS NOT NULL AS in_catalogue,
       t.name, t.kind, t.year, t.episodes
FROM latest l LEFT JOIN titles t ON t.title_id = l.id"""

TOP_HEAT_TITLES_SQL = f"""{_SCORED}
SELECT CAST(row_number() OVER (ORDER BY total_heat DESC, id) AS INTEGER) AS rank, id, total_heat, title
FROM latest ORDER BY total_heat DESC, id LIMIT 10"""

HEAT_BY_KIND_YEAR_SQL = f"""{_SCORED}
SELECT upper(trim(t.kind)) AS kind, t.year, count(*) AS titles, sum(l.total_heat) AS total_heat_sum,
       max(l.total_heat) AS max_total_heat, CAST(sum(l.raw_heat) AS BIGINT) AS raw_heat_sum
FROM latest l LEFT JOIN titles t ON t.title_id = l.id GROUP BY ALL"""

DAILY_TITLE_HEAT_SQL = f"""{_SCORED}
SELECT id, {_DAY} AS day, arg_max(raw_heat, seq) AS raw_heat, arg_max(total_heat, seq) AS total_heat,
       count(*) AS messages
FROM scored GROUP BY ALL"""

HOURLY_BATCHES_SQL = f"""{_BASE}
SELECT {_HOUR} AS batch_start, CAST(sum(copies) AS BIGINT) AS records, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, min(seq) AS min_seq, max(seq) AS max_seq
FROM classified GROUP BY ALL"""

BATCH_COMMENT_TOTAL_SQL = f"""{_BASE}
SELECT {_HOUR} AS batch_start, CAST(sum(comment_total) AS BIGINT) AS comment_total FROM valid GROUP BY ALL"""

_WRAP = "((({x}) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648"


def _wrap(x: str) -> str:
    return _WRAP.format(x=x)


_PRODUCT = ("list_reduce(list_prepend(CAST(1 AS HUGEINT), list(CAST({v} AS HUGEINT))), "
            "lambda a, b: " + _wrap("a * b") + ")")

BATCH_HEAT_PRODUCT_SQL = f"""{_SCORED},
factors AS (
  SELECT {_HOUR} AS batch_start, {_wrap("CAST(raw_heat AS HUGEINT)")} AS r,
         CAST(floor(least(decay, 2147483647)) AS HUGEINT) AS d
  FROM scored
),
prods AS (
  SELECT batch_start, {_PRODUCT.format(v="r")} AS rp, {_PRODUCT.format(v="d")} AS dp
  FROM factors GROUP BY batch_start
)
SELECT batch_start, CAST({_wrap("rp * dp")} AS INTEGER) AS heat_product, CAST(rp AS INTEGER) AS raw_product
FROM prods"""

BATCH_TOTAL_HEAT_SQL = f"""{_SCORED},
factors AS (
  SELECT {_HOUR} AS batch_start, {_wrap("CAST(raw_heat AS HUGEINT)")} AS r,
         CAST(floor(least(decay, 2147483647)) AS HUGEINT) AS d, heat_delta
  FROM scored
),
prods AS (
  SELECT batch_start, {_PRODUCT.format(v="r")} AS rp, {_PRODUCT.format(v="d")} AS dp,
         sum(heat_delta) AS deltas
  FROM factors GROUP BY batch_start
)
SELECT batch_start, CAST({_wrap(_wrap("rp * dp") + " + deltas")} AS INTEGER) AS total_heat FROM prods"""

PER_BATCH_LATEST_SQL = f"""{_BASE}
SELECT {_HOUR} AS batch_start, id, max(seq) AS seq, arg_max(time, seq) AS time,
       arg_max(raw_heat, seq) AS raw_heat, count(*) AS messages
FROM valid GROUP BY ALL"""

HOURLY_HEAT_LEADERBOARD_SQL = f"""{_SCORED},
per_id AS (SELECT {_HOUR} AS batch_start, id, arg_max(total_heat, seq) AS total_heat FROM scored GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY total_heat DESC, id) AS rank FROM per_id)
SELECT batch_start, CAST(rank AS INTEGER) AS rank, id, total_heat FROM ranked WHERE rank <= 10"""

HOURLY_ACTIVE_TITLES_SQL = f"""{_BASE}
SELECT {_HOUR} AS batch_start, count(DISTINCT id) AS titles, count(*) AS messages FROM valid GROUP BY ALL"""

BATCH_JOIN_SQL = f"""{_BASE},
m AS (SELECT {_HOUR} AS batch_start, id, count(*) AS messages FROM valid GROUP BY ALL),
g AS (SELECT time_bucket(INTERVAL 1 HOUR, tagged_at) AS batch_start, title_id AS id, count(*) AS tags
      FROM user_tags GROUP BY ALL)
SELECT m.batch_start, m.id, m.messages, g.tags FROM m JOIN g USING (batch_start, id)"""

BATCH_COGROUP_SQL = f"""{_BASE},
m AS (SELECT {_HOUR} AS batch_start, id, list_sort(list(DISTINCT seq)) AS seqs FROM valid GROUP BY ALL),
g AS (SELECT time_bucket(INTERVAL 1 HOUR, tagged_at) AS batch_start, title_id AS id,
             list_sort(list(tag_id)) AS tag_ids FROM user_tags GROUP BY ALL)
SELECT coalesce(m.batch_start, g.batch_start) AS batch_start, coalesce(m.id, g.id) AS id,
       coalesce(m.seqs, []::BIGINT[]) AS seqs, coalesce(g.tag_ids, []::BIGINT[]) AS tag_ids
FROM m FULL JOIN g ON m.batch_start = g.batch_start AND m.id = g.id"""

SQUARE_VALUES_SQL = "SELECT title_id, CAST(episodes AS BIGINT) * episodes AS episodes_squared FROM titles"
COUNT_BY_VALUE_SQL = "SELECT tag, count(*) AS n FROM user_tags GROUP BY tag"
SUM_VALUES_SQL = "SELECT CAST(sum(episodes) AS BIGINT) AS total FROM titles"
AVERAGE_VALUES_SQL = """SELECT count(episodes) AS n,
  CASE WHEN count(episodes) > 0 THEN CAST(trunc(sum(episodes) / count(episodes)) AS BIGINT) END AS avg_trunc,
  avg(episodes) AS avg FROM titles"""
DISTINCT_VALUES_SQL = "SELECT DISTINCT tag FROM user_tags"
TOP_K_VALUES_SQL = """SELECT CAST(row_number() OVER (ORDER BY episodes DESC) AS INTEGER) AS rank, episodes
FROM titles WHERE episodes IS NOT NULL ORDER BY episodes DESC LIMIT 10"""
LEAST_K_VALUES_SQL = """SELECT CAST(row_number() OVER (ORDER BY episodes, title_id) AS INTEGER) AS rank, title_id, episodes
FROM titles WHERE episodes IS NOT NULL ORDER BY episodes, title_id LIMIT 10"""

_RIGHT_TAGS = "SELECT unnest(tags) AS tag FROM titles"
UNION_ALL_BAGS_SQL = f"SELECT tag FROM user_tags UNION ALL {_RIGHT_TAGS}"
INTERSECT_VALUES_SQL = f"""SELECT DISTINCT u.tag FROM user_tags u
WHERE EXISTS (SELECT 1 FROM ({_RIGHT_TAGS}) r WHERE r.tag IS NOT DISTINCT FROM u.tag)"""
SUBTRACT_VALUES_SQL = f"""SELECT u.tag FROM user_tags u
WHERE NOT EXISTS (SELECT 1 FROM ({_RIGHT_TAGS}) r WHERE r.tag IS NOT DISTINCT FROM u.tag)"""

# Tokens: split at single spaces after dropping trailing spaces; a line of
# only spaces has none.
_TOKENS = """tok AS (
  SELECT position, file, line,
    CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM comment_lines
),
tokens AS (SELECT position, file, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS token_index FROM tok)"""

TOKENIZE_LINES_SQL = f"WITH {_TOKENS}\nSELECT position, CAST(token_index AS INTEGER) AS token_index, token FROM tokens"
TOP_WORDS_SQL = f"""WITH {_TOKENS},
c AS (SELECT token AS word, count(*) AS count FROM tokens GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(word)) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, encode(word) LIMIT 20"""
WORD_COUNTS_SQL = f"""WITH {_TOKENS}
SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"""
WORD_COUNTS_BY_FILE_SQL = f"""WITH {_TOKENS},
l AS (SELECT file, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines FROM comment_lines GROUP BY file),
t AS (SELECT file, count(*) AS tokens, count(DISTINCT token) AS distinct_tokens FROM tokens GROUP BY file)
SELECT l.file, l.lines, l.empty_lines, coalesce(t.tokens, 0) AS tokens, coalesce(t.distinct_tokens, 0) AS distinct_tokens
FROM l LEFT JOIN t USING (file)"""

LOG_LINES_MATCHING_SQL = "SELECT position, file, line FROM job_log WHERE contains(line, 'Error')"
ERROR_LINES_SQL = "SELECT position, file, line FROM job_log WHERE contains(line, 'error')"
FIRST_ERROR_LINES_SQL = ERROR_LINES_SQL + " ORDER BY position LIMIT 10"
ERROR_LINES_BY_FILE_SQL = """SELECT file, count(*) AS lines,
  count(*) FILTER (WHERE contains(line, 'error')) AS lower_matches,
  count(*) FILTER (WHERE contains(line, 'Error')) AS capital_matches
FROM job_log GROUP BY file"""
LOG_LEVEL_COUNTS_SQL = r"""WITH h AS (
  SELECT regexp_extract(line, '^(\d\d)/(\d\d)/(\d\d) (\d\d):(\d\d):(\d\d) ([A-Z]+)( |$)',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'level']) AS p
  FROM job_log WHERE regexp_matches(line, '^\d\d/\d\d/\d\d \d\d:\d\d:\d\d [A-Z]+( |$)')
),
t AS (
  SELECT TRY_CAST(printf('20%s-%s-%s %s:%s:%s+00', p.y, p.mo, p.d, p.h, p.mi, p.s) AS TIMESTAMPTZ) AS ts, p.level
  FROM h
)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, level, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY ALL"""

_WIN = """CROSS JOIN (SELECT unnest([0, 1, 2]) AS k) ks"""


def _windowed(src: str, ts: str) -> str:
    start = f"time_bucket(INTERVAL 1 HOUR, {ts}) - k * INTERVAL 1 HOUR"
    return (f"(SELECT *, {start} AS window_start, {start} + INTERVAL 3 HOUR AS window_end "
            f"FROM {src} {_WIN})")


SLIDING_WINDOW_ROWS_SQL = f"""{_BASE}
SELECT window_start, window_end, seq, id, time FROM {_windowed("valid", "arrival_ts")} w"""
SLIDING_WINDOW_COUNTS_SQL = f"""{_BASE}
SELECT window_start, window_end, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid
FROM {_windowed("classified", "arrival_ts")} w GROUP BY ALL"""
SLIDING_WINDOW_HEAT_SUM_SQL = f"""{_BASE}
SELECT window_start, window_end, CAST(sum(raw_heat) AS BIGINT) AS raw_heat_sum, max(raw_heat) AS max_raw_heat
FROM {_windowed("valid", "arrival_ts")} w GROUP BY ALL"""
SLIDING_WINDOW_HEAT_BY_TITLE_SQL = f"""{_SCORED}
SELECT window_start, window_end, id, CAST(sum(heat_delta) AS BIGINT) AS heat_gain, count(*) AS messages
FROM {_windowed("scored", "arrival_ts")} w GROUP BY ALL"""
SLIDING_WINDOW_TAG_COUNTS_SQL = f"""SELECT window_start, window_end, tag, count(*) AS n
FROM {_windowed("user_tags", "tagged_at")} w GROUP BY ALL"""

TITLE_ACTIVITY_SESSIONS_SQL = f"""{_BASE},
o AS (SELECT id, seq, arrival_ts, lag(arrival_ts) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS prev FROM valid),
f AS (SELECT *, CASE WHEN prev IS NULL OR arrival_ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM o),
s AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS session FROM f)
SELECT id, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM s GROUP BY id, session"""

SNAPSHOT_GAPS_SQL = f"""{_BASE},
t AS (SELECT DISTINCT id, time FROM valid),
p AS (SELECT id, lag(time) OVER (PARTITION BY id ORDER BY time) AS gap_start, time AS gap_end FROM t)
SELECT id, gap_start, gap_end, gap_end - gap_start AS gap_seconds FROM p WHERE gap_end - gap_start > 21600"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {RECORDS_CTE},
g AS (SELECT seq, min(seq) OVER (PARTITION BY msg_key, value) AS original_seq FROM records WHERE value IS NOT NULL)
SELECT seq, original_seq FROM g WHERE seq > original_seq"""

LATE_SNAPSHOTS_SQL = f"""{_BASE},
p AS (SELECT seq, id, time, max(time) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior_max_time FROM valid)
SELECT seq, id, time, prior_max_time, prior_max_time - time AS lateness_seconds FROM p WHERE time < prior_max_time"""

_MONO = [c for c in _COUNTERS if c != "watching"]
COUNTER_REGRESSIONS_SQL = f"""{_BASE},
p AS (SELECT seq, id, {", ".join(_MONO)},
  {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _MONO)}
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY time, seq)),
u AS ({" UNION ALL ".join(f"SELECT seq, '{c}' AS counter, id, prev_{c} AS previous, {c} AS current FROM p" for c in _MONO)})
SELECT * FROM u WHERE current < previous"""

REJECT_REASON_COUNTS_SQL = f"""{_BASE}
SELECT {_DAY} AS day, reason, count(*) AS n FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""

TITLE_COUNTER_GROWTH_SQL = f"""{_BASE},
g AS (SELECT id, arg_min(time, (time, seq)) AS first_time, arg_max(time, (time, seq)) AS last_time,
             arg_min(raw_heat, (time, seq)) AS first_raw_heat, arg_max(raw_heat, (time, seq)) AS last_raw_heat,
             count(*) AS messages FROM valid GROUP BY id)
SELECT *, CASE WHEN last_time <> first_time
               THEN (last_raw_heat - first_raw_heat) * 86400.0 / (last_time - first_time) END AS growth_per_day
FROM g"""

TITLE_NAME_CHANGES_SQL = f"""{_BASE},
p AS (SELECT id, title, count(*) AS messages, min(seq) AS first_seq FROM valid WHERE title IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE id IN (SELECT id FROM p GROUP BY id HAVING count(*) >= 2)"""

TITLES_NEVER_SNAPSHOTTED_SQL = f"""{_BASE}
SELECT title_id, name, listed_at FROM titles WHERE title_id NOT IN (SELECT id FROM valid)"""

UNKNOWN_SNAPSHOT_TITLES_SQL = f"""{_BASE}
SELECT id, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq, arg_max(title, seq) AS last_title
FROM valid WHERE id NOT IN (SELECT title_id FROM titles) GROUP BY id"""

JSON_KEY_COVERAGE_SQL = f"""{_BASE},
k AS (SELECT DISTINCT seq, unnest(json_keys(value)) AS key_name, value FROM classified WHERE is_object)
SELECT key_name, count(*) AS present,
       count(*) FILTER (WHERE json_type(value, '$."' || key_name || '"') = 'NULL') AS nulls
FROM k GROUP BY key_name"""

_STORE_FIELDS = """s AS (
  SELECT row_key, json, cell_ts,
    coalesce(CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT' END, false) AS is_record
  FROM heat_store
),
f AS (
  SELECT *,
    CASE WHEN is_record THEN json_extract_string(json, '$.title') END AS title,
    CASE WHEN is_record THEN json_extract_string(json, '$.score') END AS score,
    CASE WHEN is_record THEN json_type(json, '$.awaiting') END AS awaiting_t,
    CASE WHEN is_record THEN json_extract_string(json, '$.awaiting') END AS awaiting_s,
    CASE WHEN is_record THEN json_type(json, '$.watching') END AS watching_t,
    CASE WHEN is_record THEN json_extract_string(json, '$.watching') END AS watching_s,
    CASE WHEN is_record THEN json_type(json, '$.seen') END AS seen_t,
    CASE WHEN is_record THEN json_extract_string(json, '$.seen') END AS seen_s,
    CASE WHEN is_record THEN json_type(json, '$.comment_count') END AS comment_count_t,
    CASE WHEN is_record THEN json_extract_string(json, '$.comment_count') END AS comment_count_s,
    CASE WHEN is_record THEN json_type(json, '$.total_heat') END AS total_heat_t,
    CASE WHEN is_record THEN json_extract_string(json, '$.total_heat') END AS total_heat_s
  FROM s
)"""


def _store_int(k: str) -> str:
    return (f"CASE WHEN {k}_t = 'VARCHAR' AND regexp_full_match({k}_s, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({k}_s AS BIGINT) END AS {k}")


DECODE_STORE_RECORDS_SQL = f"""WITH {_STORE_FIELDS}
SELECT row_key, is_record, title, score, {", ".join(_store_int(k) for k in ("awaiting", "watching", "seen", "comment_count"))},
  CASE WHEN total_heat_t = 'VARCHAR' AND regexp_full_match(total_heat_s, '[+-]?[0-9]+(\\.[0-9]+)?')
       THEN TRY_CAST(total_heat_s AS DOUBLE) END AS total_heat, cell_ts
FROM f"""

_REQ = ("awaiting", "watching", "seen", "comment_count", "total_heat")
MALFORMED_STORE_RECORDS_SQL = f"""WITH {_STORE_FIELDS},
p AS (SELECT row_key,
  CASE WHEN NOT is_record THEN 'not_object'
       WHEN {" OR ".join(f"{k}_t IS NULL OR {k}_t = 'NULL'" for k in _REQ)} THEN 'missing_key'
       WHEN {" OR ".join(f"NOT ({k}_t = 'VARCHAR' AND regexp_full_match({k}_s, '[0-9]+'))" for k in _REQ[:4])}
         OR NOT (total_heat_t = 'VARCHAR' AND regexp_full_match(total_heat_s, '[+-]?[0-9]+(\\.[0-9]+)?'))
       THEN 'not_numeric' END AS problem
  FROM f)
SELECT row_key, problem FROM p WHERE problem IS NOT NULL"""

STORE_RECONCILE_SQL = f"""{_SCORED},
{_STORE_FIELDS},
old AS (SELECT row_key, CASE WHEN total_heat_t = 'VARCHAR' AND regexp_full_match(total_heat_s, '[+-]?[0-9]+(\\.[0-9]+)?')
                             THEN TRY_CAST(total_heat_s AS DOUBLE) END AS store_total_heat FROM f)
SELECT coalesce(o.row_key, l.id) AS row_key,
       CASE WHEN o.row_key IS NULL THEN 'new' WHEN l.id IS NULL THEN 'stale' ELSE 'replaced' END AS status,
       o.store_total_heat, l.total_heat AS new_total_heat
FROM old o FULL JOIN latest l ON o.row_key = l.id"""

TAG_COUNTS_PER_TITLE_SQL = r"""WITH n AS (
  SELECT title_id, user_id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM user_tags
)
SELECT title_id, tag, count(DISTINCT user_id) AS users, count(*) AS n FROM n
WHERE tag IS NOT NULL AND tag <> '' GROUP BY ALL"""

ENCODE_HEAT_RECORDS_SQL = f"""{_SCORED}
SELECT id AS row_key, json_merge_patch('{{}}', json_object(
  'title', title, 'score', score, 'awaiting', CAST(awaiting AS VARCHAR), 'watching', CAST(watching AS VARCHAR),
  'seen', CAST(seen AS VARCHAR), 'comment_count', CAST(comment_total AS VARCHAR),
  'total_heat', TRY_CAST(TRY_CAST(total_heat AS DECIMAL(38, 6)) AS VARCHAR)))::VARCHAR AS json
FROM latest"""

OFFSET_GAPS_SQL = """WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM snapshot_messages),
p AS (SELECT topic, kafka_partition, kafka_offset,
             lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev FROM o)
SELECT topic, kafka_partition, prev + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - prev - 1 AS missing
FROM p WHERE kafka_offset - prev - 1 > 0"""

COMPACT_HEAT_STORE_SQL = """
SELECT row_key, json, batch_id FROM (
  SELECT row_key, json, batch_id, write_id FROM heat_store_batches
  UNION ALL SELECT row_key, json, NULL, NULL FROM heat_store)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY batch_id DESC NULLS LAST, write_id DESC NULLS LAST) = 1
"""


MESSAGE_INTAKE_JOB_SQL = """WITH r AS (
  SELECT * FROM snapshot_messages
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY seq) = 1
)
SELECT topic, kafka_partition, kafka_offset,
       row_number() OVER (ORDER BY arrival_ts, topic, kafka_partition, kafka_offset) AS arrival_no, msg_key, value, arrival_ts
FROM r"""

HEAT_HISTORY_RESTATEMENT_SQL = f"""{_BASE},
d AS (SELECT *, CAST(floor(time / 86400) AS INTEGER) AS n FROM valid),
f AS (
  SELECT id, DATE '1970-01-01' + n AS day,
         arg_max(raw_heat, (time, seq)) FILTER (WHERE epoch_us(arrival_ts) < (n + 1) * 86400000000) AS published_raw_heat,
         arg_max(raw_heat, (time, seq)) AS restated_raw_heat,
         count(*) FILTER (WHERE epoch_us(arrival_ts) >= (n + 1) * 86400000000) AS late_messages
  FROM d GROUP BY ALL
)
SELECT * FROM f WHERE published_raw_heat IS DISTINCT FROM restated_raw_heat"""

DECAY_RATE_BACKTEST_SQL = f"""{_SCORED},
anchored AS (SELECT *, time - first_value(time) OVER (PARTITION BY id ORDER BY seq) AS age, {_DAY} AS day FROM scored),
states AS (
  SELECT id, day, arg_max(raw_heat, seq) AS raw, arg_max(heat_delta, seq) AS delta, arg_max(age, seq) AS age
  FROM anchored GROUP BY ALL
),
pairs AS (
  SELECT a.day, rate, b.raw - a.raw AS growth, a.raw * exp(-rate * a.age / 864000.0) + a.delta AS heat
  FROM states a JOIN states b ON a.id = b.id AND b.day = a.day + 1, (SELECT unnest([2.0::DOUBLE, 4.0, 8.0, 16.0]) AS rate)
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY day, rate ORDER BY heat) + (count(*) OVER (PARTITION BY day, rate, heat) - 1) / 2 AS h,
         rank() OVER (PARTITION BY day, rate ORDER BY growth) + (count(*) OVER (PARTITION BY day, rate, growth) - 1) / 2 AS g
  FROM pairs WHERE isfinite(heat)
)
SELECT day, rate, count(*) AS titles,
       CASE WHEN min(h) < max(h) AND min(g) < max(g) THEN corr(h, g) END AS agreement
FROM ranked GROUP BY ALL"""

ERROR_SIGNATURES_SQL = r"""WITH l AS (
  SELECT file, position, regexp_extract(line, '^(\d\d)/(\d\d)/(\d\d) (\d\d:\d\d:\d\d) ([A-Z]+)( |$)', ['y', 'mo', 'd', 't', 'level']) AS p,
         regexp_replace(regexp_replace(line, '^\d\d/\d\d/\d\d \d\d:\d\d:\d\d [A-Z]+( |$)', ''), '[0-9]+', '#', 'g') AS pattern
  FROM job_log
),
s AS (SELECT *, TRY_CAST(printf('20%s-%s-%s %s+00', p.y, p.mo, p.d, p.t) AS TIMESTAMPTZ) AS ts FROM l),
e AS (
  SELECT file, ts, last_value(CASE WHEN ts IS NOT NULL THEN {'level': p.level, 'pattern': pattern} END IGNORE NULLS)
                     OVER (PARTITION BY file ORDER BY position) AS event
  FROM s
)
SELECT event.pattern AS pattern, count(ts) AS events, count(*) - count(ts) AS trace_lines, count(DISTINCT file) AS files,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM e WHERE event.level = 'ERROR' GROUP BY ALL"""

CLOSED_HOUR_FEED_SQL = f"""{_BASE},
m AS (
  SELECT to_timestamp(floor(time / 3600) * 3600) AS hour_start, id, count(*) AS messages, arg_max(raw_heat, (time, seq)) AS raw_heat
  FROM valid WHERE epoch_us(arrival_ts) < (floor(time / 3600) + 2) * 3600000000 GROUP BY ALL
),
t AS (
  SELECT time_bucket(INTERVAL 1 HOUR, tagged_at) AS hour_start, title_id AS id, count(*) AS tags, count(DISTINCT user_id) AS taggers
  FROM user_tags GROUP BY ALL
)
SELECT hour_start, id, coalesce(messages, 0) AS messages, raw_heat, coalesce(tags, 0) AS tags, coalesce(taggers, 0) AS taggers
FROM m FULL JOIN t USING (hour_start, id)"""

TAGS_WITH_HEAT_STREAM_SQL = f"""{_BASE},
found AS (
  SELECT tag_id, max(seq) AS seq, arg_max(raw_heat, seq) AS raw_heat
  FROM user_tags JOIN valid ON id = title_id AND arrival_ts <= tagged_at AND arrival_ts > tagged_at - INTERVAL 24 HOUR GROUP BY ALL
)
SELECT tag_id, title_id, user_id, tag, tagged_at, seq, raw_heat FROM user_tags LEFT JOIN found USING (tag_id)"""
