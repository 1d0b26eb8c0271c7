"""DuckDB SQL stating what several audit queries return, over the same tables.

These are independent, single-machine formulations used to check the Spark
plans on small inputs: each constant is one SELECT over views named after the
input tables. Shared steps are written once as common table expressions and
prefixed to the queries that need them. Timestamps are instants; local times
use the business zone Asia/Shanghai (UTC+8, no daylight saving).
"""

from __future__ import annotations

# Distinct messages, parsed; reason is null for a valid flow.
_PARSED = r"""
msgs AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_ts, value
    FROM flow_messages
),
objs AS (
    SELECT topic || ':' || CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR) AS flow_id,
           kafka_ts, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM msgs
),
fields AS (
    SELECT flow_id, kafka_ts, value, obj,
           json_extract_string(obj, '$."@timestamp"') AS ts_text,
           json_extract_string(obj, '$.source.ip') AS client_ip,
           json_extract_string(obj, '$.destination.ip') AS server_ip,
           CASE WHEN json_type(obj, '$.destination.port') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(obj, '$.destination.port') AS INTEGER) END AS server_port,
           json_extract_string(obj, '$.query') AS request,
           json_extract_string(obj, '$.url.full') AS full_url,
           json_type(obj, '$.http') AS http_type,
           TRY_CAST(json_extract(obj, '$.http.response.status_code') AS INTEGER) AS status_code
    FROM objs
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_naive
    FROM fields
),
judged AS (
    SELECT *,
           timezone('UTC', event_naive) AS event_time,
           CASE WHEN obj IS NULL THEN 'corrupt_json'
                WHEN event_naive IS NULL THEN 'bad_time'
                WHEN request IS NULL THEN 'missing_query'
                WHEN http_type IS NULL OR http_type <> 'OBJECT' THEN 'missing_http'
                WHEN client_ip IS NULL THEN 'missing_source'
                WHEN server_ip IS NULL OR server_port IS NULL THEN 'missing_destination'
           END AS reason
    FROM timed
),
flows AS (
    SELECT flow_id, event_time, client_ip, server_ip, server_port, request, full_url, status_code, kafka_ts
    FROM judged WHERE reason IS NULL
)"""

FLOW_DECODE_SQL = f"WITH {_PARSED}\nSELECT * FROM flows"

FLOW_QUARANTINE_SQL = f"WITH {_PARSED}\nSELECT flow_id, kafka_ts, value, reason FROM judged WHERE reason IS NOT NULL"

_LATEST = r"""
latest AS (
    SELECT m.model_id, m.model_code, m.level, v.version_id, v.rule_json, v.created_at
    FROM models m
    LEFT JOIN (
        SELECT model_id, arg_max(version_id, version_id) AS version_id,
               arg_max(rule_json, version_id) AS rule_json, arg_max(created_at, version_id) AS created_at
        FROM model_versions GROUP BY model_id
    ) v USING (model_id)
),
elements AS (
    SELECT model_id, level, CAST(i AS INTEGER) AS entry_pos,
           json_extract(rule_json, '$[' || CAST(i AS VARCHAR) || ']') AS elem
    FROM (
        SELECT model_id, level, rule_json, unnest(range(CAST(json_array_length(rule_json) AS BIGINT))) AS i
        FROM latest WHERE json_valid(rule_json) AND json_type(rule_json) = 'ARRAY'
    )
),
allow AS (
    SELECT entry_pos,
           CASE WHEN ip IS NULL OR ip = '' OR ip = 'null' THEN NULL ELSE ip END AS ip,
           CASE WHEN ok THEN rs END AS range_start,
           CASE WHEN ok THEN re END AS range_end,
           ok AS range_valid
    FROM (
        SELECT entry_pos, ip, rs, re,
               coalesce(rng IS NOT NULL AND rng NOT IN ('', 'null')
                        AND regexp_full_match(rs, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                        AND regexp_full_match(re, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                        AND list_max(list_transform(string_split(rs, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
                        AND list_max(list_transform(string_split(re, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255,
                        false) AS ok
        FROM (
            SELECT entry_pos, json_extract_string(elem, '$.ip') AS ip, json_extract_string(elem, '$.ipRange') AS rng,
                   CASE WHEN strpos(json_extract_string(elem, '$.ipRange'), '-') > 0
                        THEN split_part(json_extract_string(elem, '$.ipRange'), '-', 1) END AS rs,
                   CASE WHEN strpos(json_extract_string(elem, '$.ipRange'), '-') > 0
                        THEN substr(json_extract_string(elem, '$.ipRange'),
                                    strpos(json_extract_string(elem, '$.ipRange'), '-') + 1) END AS re
            FROM elements WHERE model_id = 1
        )
    )
),
login_rules AS (
    SELECT entry_pos, json_extract_string(elem, '$.ip') AS ip,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.port'), '-?\d+')
                THEN TRY_CAST(json_extract_string(elem, '$.port') AS INTEGER) END AS port,
           json_extract_string(elem, '$.url') AS url,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.error'), '-?\d+')
                THEN TRY_CAST(json_extract_string(elem, '$.error') AS INTEGER) END AS error,
           level
    FROM elements WHERE model_id = 4
),
sensitive AS (
    SELECT entry_pos AS rule_pos, json_extract_string(elem, '$.name') AS name, json_extract_string(elem, '$.url') AS url,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.time'), '-?\d+')
                THEN TRY_CAST(json_extract_string(elem, '$.time') AS BIGINT) END AS window_s,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.amount'), '-?\d+')
                THEN TRY_CAST(json_extract_string(elem, '$.amount') AS INTEGER) END AS threshold,
           level
    FROM elements WHERE model_id = 5
),
hours AS (
    SELECT entry_pos AS window_pos, json_extract_string(elem, '$.starttime') AS start_time,
           json_extract_string(elem, '$.endtime') AS end_time, level
    FROM elements
    WHERE model_id = 3
      AND regexp_full_match(json_extract_string(elem, '$.starttime'), '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND regexp_full_match(json_extract_string(elem, '$.endtime'), '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
threshold AS (
    SELECT CASE WHEN regexp_full_match(json_extract_string(elem, '$.time'), '-?\d+')
                THEN TRY_CAST(json_extract_string(elem, '$.time') AS BIGINT) END AS window_s,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.error'), '-?\d+')
                THEN TRY_CAST(json_extract_string(elem, '$.error') AS INTEGER) END AS threshold,
           level AS burst_level,
           (SELECT max(level) FROM models WHERE model_id = 4) AS fail_level
    FROM elements WHERE model_id = 6
    QUALIFY row_number() OVER (ORDER BY entry_pos DESC) = 1
)"""

LATEST_RULE_VERSIONS_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"
ALLOW_LIST_ENTRIES_SQL = f"WITH {_LATEST}\nSELECT * FROM allow"
LOGIN_ENDPOINT_RULES_SQL = f"WITH {_LATEST}\nSELECT * FROM login_rules"
SENSITIVE_OPERATION_RULES_SQL = f"WITH {_LATEST}\nSELECT * FROM sensitive"
FORBIDDEN_HOUR_RULES_SQL = f"WITH {_LATEST}\nSELECT * FROM hours"
FAILURE_THRESHOLD_RULE_SQL = f"WITH {_LATEST}\nSELECT * FROM threshold"
REMOTE_LOGIN_SEVERITY_SQL = "SELECT max(level) AS level FROM models WHERE model_code = 'zhyddl'"

_ROUTED = r""",
ipnum AS (
    SELECT DISTINCT client_ip,
           CASE WHEN regexp_full_match(client_ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                 AND list_max(list_transform(string_split(client_ip, '.'), lambda x: TRY_CAST(x AS BIGINT))) <= 255
                THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT)
           END AS n
    FROM flows
),
monitored AS (
    SELECT * FROM flows
    WHERE server_port IN (SELECT server_port FROM systems WHERE server_port IS NOT NULL)
      AND server_ip IN (SELECT server_ip FROM systems WHERE server_ip IS NOT NULL)
),
enriched AS (
    SELECT m.*, s.subsystem_id, d.device_id, d.area
    FROM monitored m
    JOIN systems s ON s.server_port = m.server_port
    LEFT JOIN devices d ON d.client_ip = m.client_ip
),
login_traffic AS (
    SELECT m.*, 1 AS subsystem_id, d.device_id, d.area
    FROM monitored m
    LEFT JOIN devices d ON d.client_ip = m.client_ip
    WHERE m.status_code IS NOT NULL
      AND m.server_port IN (SELECT port FROM login_rules WHERE port IS NOT NULL)
      AND m.server_ip IN (SELECT ip FROM login_rules WHERE ip IS NOT NULL)
),
allow_num AS (
    SELECT ip, range_valid,
           CAST(split_part(range_start, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(range_start, '.', 2) AS BIGINT) * 65536
             + CAST(split_part(range_start, '.', 3) AS BIGINT) * 256 + CAST(split_part(range_start, '.', 4) AS BIGINT) AS lo,
           CAST(split_part(range_end, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(range_end, '.', 2) AS BIGINT) * 65536
             + CAST(split_part(range_end, '.', 3) AS BIGINT) * 256 + CAST(split_part(range_end, '.', 4) AS BIGINT) AS hi
    FROM allow
),
allowed_ips AS (
    SELECT DISTINCT i.client_ip FROM ipnum i
    WHERE EXISTS (SELECT 1 FROM allow_num a WHERE a.ip = i.client_ip
                  OR (a.range_valid AND i.n BETWEEN a.lo AND a.hi))
),
allowed_traffic AS (
    SELECT * FROM login_traffic WHERE client_ip IN (SELECT client_ip FROM allowed_ips)
),
unlisted_traffic AS (
    SELECT * FROM login_traffic WHERE client_ip NOT IN (SELECT client_ip FROM allowed_ips)
),
failed AS (
    SELECT *, CASE WHEN full_url IS NULL THEN NULL
                   WHEN strpos(full_url, '=') = 0 THEN full_url
                   ELSE regexp_extract(full_url, '=([^=]*)$', 1) END AS user_name
    FROM allowed_traffic
    WHERE request IN (SELECT url FROM login_rules WHERE url IS NOT NULL)
      AND status_code IN (SELECT error FROM login_rules WHERE error IS NOT NULL)
),
successful AS (
    SELECT *, CASE WHEN full_url IS NULL THEN NULL
                   WHEN strpos(full_url, '=') = 0 THEN full_url
                   ELSE regexp_extract(full_url, '=([^=]*)$', 1) END AS user_name
    FROM allowed_traffic
    WHERE request IN (SELECT url FROM login_rules WHERE url IS NOT NULL)
      AND status_code NOT IN (SELECT error FROM login_rules WHERE error IS NOT NULL)
),
business AS (
    SELECT * FROM enriched WHERE subsystem_id IS NOT NULL AND subsystem_id <> 1
)"""

_BASE = f"WITH {_PARSED},{_LATEST}{_ROUTED}"
_RECURSIVE_BASE = f"WITH RECURSIVE {_PARSED},{_LATEST}{_ROUTED}"

MONITORED_FLOWS_SQL = f"{_BASE}\nSELECT * FROM monitored"
ENRICH_FLOWS_SQL = f"{_BASE}\nSELECT * FROM enriched"
LOGIN_SERVER_TRAFFIC_SQL = f"{_BASE}\nSELECT * FROM login_traffic"
ALLOWED_LOGIN_TRAFFIC_SQL = f"{_BASE}\nSELECT * FROM allowed_traffic"
FAILED_LOGINS_SQL = f"{_BASE}\nSELECT * FROM failed"
SUCCESSFUL_LOGINS_SQL = f"{_BASE}\nSELECT * FROM successful"
BUSINESS_TRAFFIC_SQL = f"{_BASE}\nSELECT * FROM business"
ORDINARY_BUSINESS_FLOWS_SQL = (
    f"{_BASE}\nSELECT * FROM business WHERE request IS NOT NULL "
    "AND request NOT IN (SELECT url FROM sensitive WHERE url IS NOT NULL)"
)
SENSITIVE_RULE_MATCHES_SQL = (
    f"{_BASE}\nSELECT b.*, r.rule_pos, r.window_s, r.threshold FROM business b JOIN sensitive r ON r.url = b.request"
)
UNLISTED_IP_BY_AREA_SQL = (
    f"{_BASE}\nSELECT client_ip, area, count(DISTINCT flow_id) AS flows, min(event_time) AS first_seen, "
    "max(event_time) AS last_seen FROM unlisted_traffic GROUP BY client_ip, area"
)

# The expiring counter as a recursive walk over each key's failures in order.
FAILED_LOGIN_COUNTER_SQL = f"""{_RECURSIVE_BASE},
once AS (
    SELECT DISTINCT flow_id, event_time, coalesce(user_name, client_ip) AS counter_key FROM failed
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY counter_key ORDER BY event_time, flow_id) AS rn FROM once
),
params AS (SELECT window_s, threshold FROM threshold),
walk AS (
    SELECT o.counter_key, o.rn, o.flow_id, o.event_time, o.event_time AS window_start, 1 AS fail_count,
           1 >= p.threshold AS burst
    FROM ordered o, params p WHERE o.rn = 1
    UNION ALL
    SELECT o.counter_key, o.rn, o.flow_id, o.event_time,
           CASE WHEN w.burst OR o.event_time >= w.window_start + to_seconds(p.window_s) THEN o.event_time
                ELSE w.window_start END,
           CASE WHEN w.burst OR o.event_time >= w.window_start + to_seconds(p.window_s) THEN 1
                ELSE w.fail_count + 1 END,
           CASE WHEN w.burst OR o.event_time >= w.window_start + to_seconds(p.window_s) THEN 1
                ELSE w.fail_count + 1 END >= p.threshold
    FROM walk w JOIN ordered o ON o.counter_key = w.counter_key AND o.rn = w.rn + 1, params p
)
SELECT flow_id, counter_key, event_time, window_start, CAST(fail_count AS INTEGER) AS fail_count, burst FROM walk"""

SUSTAINED_FAILED_LOGINS_SQL = f"""{_RECURSIVE_BASE},
once AS (
    SELECT DISTINCT flow_id, event_time, coalesce(user_name, client_ip) AS counter_key FROM failed
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY counter_key ORDER BY event_time, flow_id) AS rn FROM once
),
walk AS (
    SELECT counter_key, rn, flow_id, event_time, event_time AS window_start, 1 AS fail_count FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.counter_key, o.rn, o.flow_id, o.event_time,
           CASE WHEN o.event_time >= w.window_start + INTERVAL 300 SECOND THEN o.event_time ELSE w.window_start END,
           CASE WHEN o.event_time >= w.window_start + INTERVAL 300 SECOND THEN 1 ELSE w.fail_count + 1 END
    FROM walk w JOIN ordered o ON o.counter_key = w.counter_key AND o.rn = w.rn + 1
)
SELECT flow_id, counter_key, event_time, window_start, CAST(fail_count AS INTEGER) AS fail_count,
       fail_count >= 5 AS sustained FROM walk"""

_BINDINGS = """,
bindings AS (
    SELECT substr(key_name, 4) AS client_ip, key_value AS user_name, dumped_at AS t, 0 AS kind, NULL AS flow_id
    FROM state_keys WHERE starts_with(key_name, 'ip_')
    UNION ALL
    SELECT DISTINCT client_ip, user_name, event_time AS t, 1 AS kind, flow_id FROM successful WHERE user_name IS NOT NULL
),
bound_at_instant AS (
    SELECT client_ip, t, arg_max(user_name, (kind, coalesce(flow_id, ''))) AS user_name FROM bindings GROUP BY client_ip, t
)"""

LATEST_USER_PER_IP_SQL = f"""{_BASE}{_BINDINGS}
SELECT client_ip, arg_max(user_name, (t, kind, coalesce(flow_id, ''))) AS user_name,
       max(t) AS bound_at, arg_max(flow_id, (t, kind, coalesce(flow_id, ''))) AS flow_id
FROM bindings GROUP BY client_ip"""

ATTRIBUTE_BUSINESS_USERS_SQL = f"""{_BASE}{_BINDINGS}
SELECT b.*, a.user_name
FROM business b ASOF LEFT JOIN bound_at_instant a ON a.client_ip = b.client_ip AND a.t <= b.event_time"""

EVENT_TIME_KEYS_SQL = f"""WITH {_PARSED}
SELECT flow_id, strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d %H:%M:%S.%g') AS local_time,
       epoch_ms(event_time) AS epoch_ms, strftime(timezone('Asia/Shanghai', event_time), '%H:%M:%S') AS tod
FROM flows"""

DAY_RANGE_FILTER_SQL = f"""WITH {_PARSED}
SELECT * FROM flows
WHERE timezone('Asia/Shanghai', event_time) >= TIMESTAMP '2024-03-11 00:00:00'
  AND timezone('Asia/Shanghai', event_time) < TIMESTAMP '2024-03-18 00:00:00'"""

QUEUE_OFFSET_AUDIT_SQL = """
WITH r AS (
    SELECT topic, kafka_partition, count(*) AS rows, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
    FROM flow_messages GROUP BY ALL
),
m AS (
    SELECT topic, kafka_partition, count(*) AS messages,
           count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS vals
    FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM flow_messages) GROUP BY ALL
)
SELECT topic, kafka_partition, rows, messages, rows - messages AS redelivered, min_offset, max_offset,
       max_offset - min_offset + 1 - messages AS missing_offsets, messages - vals AS repeated_values
FROM r JOIN m USING (topic, kafka_partition)"""

DEVICE_REGISTRY_ISSUES_SQL = r"""
WITH d AS (
    SELECT device_id, client_ip, area,
           list_sort(list_filter([
               CASE WHEN count(*) OVER (PARTITION BY client_ip) > 1 AND client_ip IS NOT NULL THEN 'repeated_ip' END,
               CASE WHEN regexp_matches(client_ip, '^\s|\s$') THEN 'padded_ip' END,
               CASE WHEN client_ip IS NOT NULL AND NOT (
                        regexp_full_match(client_ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
                        AND list_max(list_transform(string_split(client_ip, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255)
                    THEN 'not_ipv4' END,
               CASE WHEN client_ip IS NULL THEN 'null_ip' END,
               CASE WHEN area IS NULL OR area = '' THEN 'no_area' END,
               CASE WHEN regexp_matches(area, '^\s|\s$') THEN 'padded_area' END
           ], lambda x: x IS NOT NULL)) AS issues
    FROM devices
)
SELECT * FROM d WHERE len(issues) > 0"""

RULE_VERSION_HISTORY_SQL = """
SELECT v.model_id, m.model_code, v.version_id, v.created_at AS valid_from,
       (SELECT min(w.created_at) FROM model_versions w WHERE w.model_id = v.model_id AND w.version_id > v.version_id)
         AS valid_to
FROM model_versions v JOIN models m USING (model_id)
WHERE valid_to IS NULL OR valid_to > valid_from"""

HOURLY_LOGIN_PROFILE_SQL = f"""{_BASE},
both_kinds AS (
    SELECT DISTINCT flow_id, event_time, user_name, 1 AS ok FROM successful
    UNION ALL
    SELECT DISTINCT flow_id, event_time, user_name, 0 AS ok FROM failed
),
per AS (
    SELECT CAST(hour(timezone('Asia/Shanghai', event_time)) AS INTEGER) AS hour,
           count(*) FILTER (WHERE ok = 1) AS successes, count(*) FILTER (WHERE ok = 0) AS failures,
           count(DISTINCT user_name) AS users
    FROM both_kinds GROUP BY 1
)
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(successes, 0) AS successes, coalesce(failures, 0) AS failures,
       coalesce(users, 0) AS users
FROM (SELECT unnest(range(24)) AS hour) h LEFT JOIN per USING (hour)"""

USER_ACTIVE_DAYS_SQL = f"""{_BASE},
span AS (
    SELECT user_name, min(CAST(timezone('Asia/Shanghai', event_time) AS DATE)) AS d0,
           max(CAST(timezone('Asia/Shanghai', event_time) AS DATE)) AS d1
    FROM successful WHERE user_name IS NOT NULL GROUP BY user_name
)
SELECT user_name, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span"""

UNREGISTERED_CLIENTS_SQL = f"""{_BASE}
SELECT client_ip, count(DISTINCT flow_id) AS flows,
       count(DISTINCT flow_id) FILTER (WHERE server_ip IN (SELECT server_ip FROM systems WHERE subsystem_id = 1))
         AS login_flows,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM monitored
WHERE client_ip NOT IN (SELECT client_ip FROM devices WHERE client_ip IS NOT NULL)
GROUP BY client_ip"""

STATE_STORE_REFRESH_SQL = f"""{_BASE}{_BINDINGS}
SELECT 'ip_' || client_ip AS key_name, arg_max(user_name, (t, kind, coalesce(flow_id, ''))) AS key_value,
       CAST(-1 AS BIGINT) AS ttl_s
FROM bindings GROUP BY client_ip
UNION ALL
SELECT key_name, key_value, ttl_s FROM state_keys WHERE NOT starts_with(key_name, 'ip_')"""

# Every check, keyed by query name.
ORACLE_SQL = {
    "flow_decode": FLOW_DECODE_SQL,
    "flow_quarantine": FLOW_QUARANTINE_SQL,
    "latest_rule_versions": LATEST_RULE_VERSIONS_SQL,
    "allow_list_entries": ALLOW_LIST_ENTRIES_SQL,
    "login_endpoint_rules": LOGIN_ENDPOINT_RULES_SQL,
    "sensitive_operation_rules": SENSITIVE_OPERATION_RULES_SQL,
    "forbidden_hour_rules": FORBIDDEN_HOUR_RULES_SQL,
    "failure_threshold_rule": FAILURE_THRESHOLD_RULE_SQL,
    "remote_login_severity": REMOTE_LOGIN_SEVERITY_SQL,
    "monitored_flows": MONITORED_FLOWS_SQL,
    "enrich_flows": ENRICH_FLOWS_SQL,
    "login_server_traffic": LOGIN_SERVER_TRAFFIC_SQL,
    "allowed_login_traffic": ALLOWED_LOGIN_TRAFFIC_SQL,
    "failed_logins": FAILED_LOGINS_SQL,
    "successful_logins": SUCCESSFUL_LOGINS_SQL,
    "business_traffic": BUSINESS_TRAFFIC_SQL,
    "ordinary_business_flows": ORDINARY_BUSINESS_FLOWS_SQL,
    "sensitive_rule_matches": SENSITIVE_RULE_MATCHES_SQL,
    "unlisted_ip_by_area": UNLISTED_IP_BY_AREA_SQL,
    "failed_login_counter": FAILED_LOGIN_COUNTER_SQL,
    "sustained_failed_logins": SUSTAINED_FAILED_LOGINS_SQL,
    "latest_user_per_ip": LATEST_USER_PER_IP_SQL,
    "attribute_business_users": ATTRIBUTE_BUSINESS_USERS_SQL,
    "event_time_keys": EVENT_TIME_KEYS_SQL,
    "day_range_filter": DAY_RANGE_FILTER_SQL,
    "queue_offset_audit": QUEUE_OFFSET_AUDIT_SQL,
    "device_registry_issues": DEVICE_REGISTRY_ISSUES_SQL,
    "rule_version_history": RULE_VERSION_HISTORY_SQL,
    "hourly_login_profile": HOURLY_LOGIN_PROFILE_SQL,
    "user_active_days": USER_ACTIVE_DAYS_SQL,
    "unregistered_clients": UNREGISTERED_CLIENTS_SQL,
    "state_store_refresh": STATE_STORE_REFRESH_SQL,
}
