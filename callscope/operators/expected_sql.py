"""DuckDB SQL that states what the operators return, written independently of them.

Used only by tests to check the Spark plans against a second engine. Tables
are registered as views under their own names. Pairing is an inequality join
with ``min(seq)`` here, where the Spark operator uses a window.
"""

# Month abbreviations January to December, as a DuckDB list literal.
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_EVENT_RE = (
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{1,2}), (\d{4}) @ "
    r"(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})"
)


def _event_time(col: str) -> str:
    norm = f"regexp_replace({col}, '\\s+', ' ', 'g')"
    g = [f"regexp_extract({norm}, '{_EVENT_RE}', {i})" for i in range(8)]
    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d.%s', {g[3]}::int, list_position({_MONTHS}, {g[1]}), "
        f"{g[2]}::int, {g[4]}::int, {g[5]}::int, {g[6]}::int, rpad(left({g[7]}, 3), 3, '0'))"
    )
    return (
        f"(CASE WHEN regexp_full_match({norm}, '{_EVENT_RE}') AND {g[6]}::int < 60 "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S.%g') END)"
    )


def _call_time(col: str) -> str:
    pat = r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}):(\d{3})"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pat}') AND regexp_extract({col}, '{pat}', 6)::int < 60 "
        f"THEN try_strptime(regexp_replace({col}, '{pat}', '\\1-\\2-\\3 \\4:\\5:\\6.\\7'), "
        f"'%Y-%m-%d %H:%M:%S.%g') END)"
    )


def _duration(col: str) -> str:
    pat = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pat}') AND isfinite(TRY_CAST({col} AS DOUBLE)) "
        f"THEN round(TRY_CAST({col} AS DOUBLE) * 1000, 6) END)"
    )


EVENT_TIME_SQL = _event_time("timestamp")

# Typed calls from the processed export: one row per seq, bad values null.
CALLS_SQL = f"""
SELECT seq, {_call_time('timestamp')} AS timestamp, service_name, event_code, event_provider,
       trace_id, transaction_id, message, callee, {_duration('call_duration')} AS duration_ms
FROM (SELECT DISTINCT * FROM call_records)
"""

# Client lines with pairing, by brute force: the smallest later response seq.
PAIRING_SQL = f"""
WITH client AS (
  SELECT *, contains(message, '->') AS is_request, contains(message, '<-') AS is_response,
         {EVENT_TIME_SQL} AS event_time
  FROM (SELECT DISTINCT * FROM log_lines)
  WHERE contains(message, '-> Client') OR contains(message, '<- Client')
), nxt AS (
  SELECT q.seq, min(r.seq) AS response_seq
  FROM client q JOIN client r
    ON r.event_provider = q.event_provider AND r.seq > q.seq AND r.is_response
  WHERE q.is_request
  GROUP BY q.seq
)
SELECT c.*, n.response_seq, r.event_time AS response_time,
       CAST(epoch_ms(r.event_time) - epoch_ms(c.event_time) AS DOUBLE) AS duration_ms
FROM client c LEFT JOIN nxt n ON n.seq = c.seq LEFT JOIN client r ON r.seq = n.response_seq
"""

PAIR_CALLS_SQL = f"""
SELECT seq, event_provider, is_request, is_response, response_seq, duration_ms
FROM ({PAIRING_SQL})
"""

PREPARE_CALLS_SQL = f"""
SELECT seq, event_time AS timestamp, service_name, event_code, event_provider, trace_id,
       transaction_id, message, ingested_at, source_file,
       CASE WHEN len(string_split(message, ':')) >= 3
            THEN nullif(string_split(message, ':')[2], '') END AS callee,
       duration_ms
FROM ({PAIRING_SQL})
WHERE is_request AND duration_ms IS NOT NULL
"""


def _over_calls(body: str) -> str:
    text = body.strip()
    for lead in ("WITH RECURSIVE ", "WITH "):
        if text.startswith(lead):
            return f"{lead}calls AS ({CALLS_SQL}),\n{text[len(lead):]}"
    return f"WITH calls AS ({CALLS_SQL})\n{text}"


_EDGES = "SELECT service_name, callee, count(*) AS calls FROM calls WHERE service_name IS NOT NULL AND callee IS NOT NULL GROUP BY ALL"
_NODES = f"SELECT service_name AS service FROM ({_EDGES}) UNION SELECT callee FROM ({_EDGES})"
_INCOMING = f"""SELECT n.service, coalesce(sum(e.calls), 0)::BIGINT AS incoming_calls
FROM ({_NODES}) n LEFT JOIN ({_EDGES}) e ON e.callee = n.service GROUP BY n.service"""
_RANGE = f"""SELECT coalesce(min(c), 0)::BIGINT AS incoming_min, coalesce(max(c), 1)::BIGINT AS incoming_max
FROM (SELECT callee, sum(calls) AS c FROM ({_EDGES}) GROUP BY callee)"""


def _label(avg: str, code: str) -> str:
    return f"{code} || ' (avg: ' || coalesce(printf('%.1f', {avg}), 'nan') || 'ms)'"


def _within(ts: str, start: str, end: str) -> str:
    return (
        f"({ts} IS NOT NULL AND ({start} IS NULL OR epoch_ms({ts}) >= {start}::BIGINT * 1000) "
        f"AND ({end} IS NULL OR epoch_ms({ts}) <= {end}::BIGINT * 1000))"
    )


# Quantile positions 1 + p (n - 1), interpolated linearly: DuckDB's quantile_cont.
def _box(keys: str, source: str) -> str:
    return f"""
WITH v AS (SELECT {keys}, duration_ms AS v FROM {source} WHERE duration_ms IS NOT NULL),
q AS (SELECT {keys}, count(*) AS n, min(v) AS min, max(v) AS max,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY ALL)
SELECT q.{keys.replace(', ', ', q.')}, q.n::BIGINT AS n, q.min, q.q1, q.median, q.q3, q.max,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN v USING ({keys})
GROUP BY ALL
"""


def _stats(keys: str, cond: str) -> str:
    return _over_calls(f"""
SELECT {keys}, count(*)::BIGINT AS calls, count(duration_ms)::BIGINT AS timed,
       avg(duration_ms) AS avg_ms, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       stddev_samp(duration_ms) AS stddev_ms,
       quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms
FROM calls WHERE {cond} GROUP BY ALL""")


# Depth per scope as a recursive walk over distinct edges; UNION removes repeated
# (scope, node, depth) rows and the level cap (above any shortest path in a
# scope) stops cycles, so the minimum depth is the fewest hops.
def _depths(scope: str, source: str) -> str:
    return f"""
WITH RECURSIVE sc AS (SELECT * FROM {source} WHERE {scope} IS NOT NULL),
edges AS (SELECT DISTINCT {scope}, service_name AS src, callee AS dst FROM sc WHERE callee IS NOT NULL),
roots AS (SELECT DISTINCT {scope}, service_name AS node FROM sc
          WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.{scope} = sc.{scope} AND e.dst = sc.service_name)),
walk({scope}, node, depth) AS (
  SELECT {scope}, node, 0 FROM roots
  UNION
  SELECT e.{scope}, e.dst, w.depth + 1
  FROM walk w JOIN edges e ON e.{scope} = w.{scope} AND e.src IS NOT DISTINCT FROM w.node
  WHERE w.depth < 64
)
SELECT {scope}, node AS service, min(depth)::INT AS depth FROM walk WHERE node IS NOT NULL GROUP BY ALL
"""


def _graph_nodes(scope: str, source: str) -> str:
    return f"""
WITH d AS ({_depths(scope, source)}),
n AS (SELECT DISTINCT {scope}, s AS service FROM (
        SELECT {scope}, unnest([service_name, callee]) AS s FROM {source} WHERE {scope} IS NOT NULL)
      WHERE s IS NOT NULL)
SELECT n.{scope}, n.service, coalesce(d.depth, 0)::INT AS depth, d.depth IS NOT NULL AS reachable
FROM n LEFT JOIN d USING ({scope}, service)
"""


_REQ = "(SELECT * FROM view_requests)"


def _selected(view: str, on: list[str], required: list[str]) -> str:
    cond = " AND ".join([f"r.view = '{view}'"] + [f"r.{c} IS NOT NULL" for c in required])
    match = " AND ".join(f"c.{k} = r.{k}" for k in on)
    return (
        f"(SELECT r.request_id, c.* FROM {_REQ} r JOIN calls c ON {match} "
        f"WHERE {cond} AND {_within('c.timestamp', 'r.start_s', 'r.end_s')})"
    )


ORACLES = {
    "load_calls": CALLS_SQL,
    "pair_calls": PAIR_CALLS_SQL,
    "prepare_calls": PREPARE_CALLS_SQL,
    "client_lines": """SELECT DISTINCT * FROM log_lines
        WHERE contains(message, '-> Client') OR contains(message, '<- Client')""",
    "with_event_time": f"SELECT DISTINCT seq, timestamp, {EVENT_TIME_SQL} AS event_time FROM log_lines",
    "with_callee": """SELECT DISTINCT seq, message,
        CASE WHEN len(string_split(message, ':')) >= 3 THEN nullif(string_split(message, ':')[2], '') END AS callee
        FROM log_lines WHERE contains(message, '-> Client') OR contains(message, '<- Client')""",
    "dedupe_log_lines": "SELECT DISTINCT * FROM log_lines",
    "in_time_range": _over_calls(f"SELECT * FROM calls WHERE {_within('timestamp', '1741132800', '1741219199')}"),
    "select_calls": _over_calls("SELECT * FROM calls WHERE service_name = 'checkout' AND callee = 'payments'"),
    "call_table": _over_calls(
        "SELECT trace_id, seq, service_name, callee, event_code, duration_ms FROM calls WHERE trace_id IS NOT NULL"
    ),
    "dataset_summary": _over_calls("""
        SELECT count(*)::BIGINT AS num_records, strftime(min(timestamp), '%Y-%m-%d %H:%M:%S') AS first_timestamp,
               strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS last_timestamp,
               floor(epoch_ms(min(timestamp)) / 1000)::BIGINT AS min_timestamp,
               floor(epoch_ms(max(timestamp)) / 1000)::BIGINT AS max_timestamp FROM calls"""),
    "list_traces": _over_calls("""
        SELECT trace_id, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq))::BIGINT AS position
        FROM calls WHERE trace_id IS NOT NULL GROUP BY trace_id"""),
    "list_services": _over_calls("""
        SELECT service_name, row_number() OVER (ORDER BY service_name)::BIGINT AS position
        FROM (SELECT DISTINCT service_name FROM calls WHERE service_name IS NOT NULL)"""),
    "list_spans": _over_calls("""
        SELECT trace_id, transaction_id, min(seq) AS first_seq,
               row_number() OVER (PARTITION BY trace_id ORDER BY min(seq))::BIGINT AS position
        FROM calls WHERE trace_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY trace_id, transaction_id"""),
    "method_counts": _over_calls("""
        SELECT event_code, count(*)::BIGINT AS calls,
               row_number() OVER (ORDER BY count(*) DESC, event_code)::BIGINT AS rank
        FROM calls WHERE event_code IS NOT NULL GROUP BY event_code"""),
    "edge_method_counts": _over_calls("""
        SELECT service_name, callee, event_code, count(*)::BIGINT AS calls,
               row_number() OVER (PARTITION BY service_name, callee ORDER BY count(*) DESC, event_code)::BIGINT AS rank
        FROM calls WHERE service_name IS NOT NULL AND callee IS NOT NULL AND event_code IS NOT NULL
        GROUP BY service_name, callee, event_code"""),
    "latency_matrix": _over_calls("""
        SELECT service_name, callee, event_code, avg(duration_ms) AS avg_ms, count(*)::BIGINT AS calls
        FROM calls WHERE service_name IS NOT NULL AND callee IS NOT NULL AND event_code IS NOT NULL
          AND duration_ms IS NOT NULL GROUP BY ALL"""),
    "dependency_edges": _over_calls(_EDGES),
    "graph_nodes": _over_calls(_NODES),
    "incoming_calls": _over_calls(_INCOMING),
    "incoming_range": _over_calls(_RANGE),
    "node_load": _over_calls(f"""
        SELECT i.service, i.incoming_calls,
               CASE WHEN r.incoming_max = r.incoming_min THEN 0.0
                    ELSE (i.incoming_calls - r.incoming_min)::DOUBLE / (r.incoming_max - r.incoming_min) END AS load
        FROM ({_INCOMING}) i, ({_RANGE}) r"""),
    "trace_overlay": _over_calls("""
        SELECT trace_id, service_name, callee, count(*)::BIGINT AS calls FROM calls
        WHERE trace_id IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL GROUP BY ALL"""),
    "dependency_graph_edges": _over_calls(f"""
        WITH t AS (SELECT trace_id FROM calls WHERE trace_id IS NOT NULL ORDER BY seq LIMIT 1),
        hit AS (SELECT DISTINCT service_name, callee FROM calls WHERE trace_id IN (SELECT trace_id FROM t))
        SELECT e.service_name, e.callee, e.calls, 'Calls: ' || e.calls AS label,
               EXISTS (SELECT 1 FROM hit h WHERE h.service_name = e.service_name AND h.callee = e.callee) AS in_trace
        FROM ({_EDGES}) e"""),
    "dependency_graph_nodes": _over_calls(f"""
        WITH t AS (SELECT trace_id FROM calls WHERE trace_id IS NOT NULL ORDER BY seq LIMIT 1),
        hit AS (SELECT unnest([service_name, callee]) AS s FROM calls WHERE trace_id IN (SELECT trace_id FROM t)),
        r AS ({_RANGE})
        SELECT i.service, i.incoming_calls,
               CASE WHEN r.incoming_max = r.incoming_min THEN 0.0
                    ELSE (i.incoming_calls - r.incoming_min)::DOUBLE / (r.incoming_max - r.incoming_min) END AS load,
               i.service IN (SELECT s FROM hit WHERE s IS NOT NULL) AS in_trace
        FROM ({_INCOMING}) i, r"""),
    "trace_method_edges": _over_calls(f"""
        SELECT trace_id, service_name, callee, event_code, avg(duration_ms) AS avg_ms,
               {_label('avg(duration_ms)', 'event_code')} AS label
        FROM calls WHERE trace_id IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL
          AND event_code IS NOT NULL GROUP BY trace_id, service_name, callee, event_code"""),
    "span_method_edges": _over_calls(f"""
        SELECT transaction_id, service_name, callee, event_code, avg(duration_ms) AS avg_ms,
               {_label('avg(duration_ms)', 'event_code')} AS label
        FROM calls WHERE transaction_id IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL
          AND event_code IS NOT NULL GROUP BY transaction_id, service_name, callee, event_code"""),
    "span_summary": _over_calls("""
        SELECT transaction_id, count(*)::BIGINT AS calls, count(DISTINCT trace_id)::BIGINT AS traces,
               min(timestamp) AS first_time, max(timestamp) AS last_time, sum(duration_ms) AS total_ms
        FROM calls WHERE transaction_id IS NOT NULL GROUP BY ALL"""),
    "span_id_reuse": _over_calls("""
        SELECT transaction_id, count(DISTINCT trace_id)::BIGINT AS traces, min(trace_id) AS first_trace,
               count(*)::BIGINT AS calls
        FROM calls WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT trace_id) >= 2"""),
    "busiest_traces": _over_calls("""
        WITH t AS (SELECT trace_id, count(*) AS calls FROM calls WHERE trace_id IS NOT NULL GROUP BY ALL),
        s AS (SELECT trace_id, count(DISTINCT x)::BIGINT AS services FROM
              (SELECT trace_id, unnest([service_name, callee]) AS x FROM calls WHERE trace_id IS NOT NULL) GROUP BY ALL)
        SELECT row_number() OVER (ORDER BY t.calls DESC, t.trace_id)::INT AS rank, t.trace_id,
               t.calls::BIGINT AS calls, coalesce(s.services, 0)::BIGINT AS services
        FROM t LEFT JOIN s USING (trace_id) QUALIFY rank <= 100"""),
    "edge_calls_per_minute": _over_calls("""
        SELECT service_name, callee, date_trunc('minute', timestamp) AS minute, count(*)::BIGINT AS calls,
               avg(duration_ms) AS avg_ms
        FROM calls WHERE timestamp IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL GROUP BY ALL"""),
    "top_slowest_calls": _over_calls("""
        SELECT service_name, callee, row_number() OVER (PARTITION BY service_name, callee
                 ORDER BY duration_ms DESC, seq)::INT AS rank, seq, trace_id, event_code, duration_ms
        FROM calls WHERE service_name IS NOT NULL AND callee IS NOT NULL AND duration_ms IS NOT NULL
        QUALIFY rank <= 10"""),
    "callee_only_services": _over_calls("""
        SELECT callee AS service, count(service_name)::BIGINT AS incoming_calls FROM calls
        WHERE callee IS NOT NULL AND callee NOT IN (SELECT service_name FROM calls WHERE service_name IS NOT NULL)
        GROUP BY ALL"""),
    "service_fan_out_fan_in": _over_calls(f"""
        WITH e AS ({_EDGES})
        SELECT n.service,
               (SELECT count(*) FROM e WHERE e.service_name = n.service)::BIGINT AS fan_out,
               (SELECT count(*) FROM e WHERE e.callee = n.service)::BIGINT AS fan_in,
               coalesce((SELECT sum(calls) FROM e WHERE e.service_name = n.service), 0)::BIGINT AS calls_out,
               coalesce((SELECT sum(calls) FROM e WHERE e.callee = n.service), 0)::BIGINT AS calls_in
        FROM ({_NODES}) n"""),
    "dependency_graph_diff": _over_calls("""
        SELECT service_name, callee,
               count(*) FILTER (WHERE timestamp::DATE = DATE '2025-03-04')::BIGINT AS calls_before,
               count(*) FILTER (WHERE timestamp::DATE = DATE '2025-03-05')::BIGINT AS calls_after,
               CASE WHEN calls_before = 0 THEN 'new' WHEN calls_after = 0 THEN 'gone' ELSE 'both' END AS status
        FROM calls WHERE timestamp IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL
          AND timestamp::DATE IN (DATE '2025-03-04', DATE '2025-03-05') GROUP BY ALL"""),
    "service_load_per_hour": _over_calls(f"""
        WITH t AS (SELECT date_trunc('hour', timestamp) AS hour, service_name, callee FROM calls
                   WHERE timestamp IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL),
        n AS (SELECT DISTINCT hour, unnest([service_name, callee]) AS service FROM t),
        i AS (SELECT hour, callee AS service, count(*) AS c FROM t GROUP BY ALL), r AS ({_RANGE})
        SELECT n.hour, n.service, coalesce(i.c, 0)::BIGINT AS incoming_calls,
               CASE WHEN r.incoming_max = r.incoming_min THEN 0.0
                    ELSE (coalesce(i.c, 0) - r.incoming_min)::DOUBLE / (r.incoming_max - r.incoming_min) END AS load
        FROM n LEFT JOIN i USING (hour, service), r"""),
    "edge_latency_stats": _stats("service_name, callee", "service_name IS NOT NULL AND callee IS NOT NULL"),
    "method_latency_stats": _stats("event_code", "event_code IS NOT NULL"),
    "latency_distribution": _over_calls(_box(
        "trace_id, service_name, callee, event_code",
        "(SELECT * FROM calls WHERE trace_id IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL AND event_code IS NOT NULL)",
    )),
    "trace_service_depths": _over_calls(_depths("trace_id", "calls")),
    "span_service_depths": _over_calls(_depths("transaction_id", "calls")),
    "trace_call_graph_nodes": _over_calls(_graph_nodes("trace_id", "calls")),
    "span_call_graph_nodes": _over_calls(_graph_nodes("transaction_id", "calls")),
    "view_trace_call_table": _over_calls(
        f"SELECT request_id, seq, service_name, callee, event_code, duration_ms FROM {_selected('trace', ['trace_id'], ['trace_id'])}"
    ),
    "view_span_call_table": _over_calls(
        f"SELECT request_id, seq, service_name, callee, event_code, duration_ms FROM {_selected('span', ['transaction_id'], ['transaction_id'])}"
    ),
    "view_trace_call_graph_edges": _over_calls(f"""
        SELECT request_id, service_name, callee, event_code, avg(duration_ms) AS avg_ms,
               {_label('avg(duration_ms)', 'event_code')} AS label
        FROM {_selected('trace', ['trace_id'], ['trace_id'])}
        WHERE service_name IS NOT NULL AND callee IS NOT NULL AND event_code IS NOT NULL
        GROUP BY request_id, service_name, callee, event_code"""),
    "view_trace_call_graph_nodes": _over_calls(
        _graph_nodes("request_id", _selected("trace", ["trace_id"], ["trace_id"]))
    ),
    "view_span_call_graph_nodes": _over_calls(
        _graph_nodes("request_id", _selected("span", ["transaction_id"], ["transaction_id"]))
    ),
    "view_heatmap": _over_calls(f"""
        SELECT request_id, callee, event_code, avg(duration_ms) AS avg_ms
        FROM {_selected('heatmap', ['service_name'], ['service_name'])}
        WHERE callee IS NOT NULL AND event_code IS NOT NULL AND duration_ms IS NOT NULL GROUP BY ALL"""),
    "view_dependency_edges": _over_calls(f"""
        WITH g AS (SELECT r.request_id, r.trace_id AS sel, c.* FROM {_REQ} r JOIN calls c
                   ON {_within('c.timestamp', 'r.start_s', 'r.end_s')}
                   WHERE r.view = 'trace' AND c.service_name IS NOT NULL AND c.callee IS NOT NULL)
        SELECT request_id, service_name, callee, count(*)::BIGINT AS calls, 'Calls: ' || count(*) AS label,
               bool_or(coalesce(trace_id = sel, false)) AS in_trace
        FROM g GROUP BY request_id, service_name, callee"""),
    "view_edge_method_histogram": _over_calls("""
        SELECT r.request_id, c.event_code, count(*)::BIGINT AS calls,
               row_number() OVER (PARTITION BY r.request_id ORDER BY count(*) DESC, c.event_code)::INT AS rank
        FROM view_requests r JOIN calls c ON c.service_name = r.service_name AND c.callee = r.callee
        WHERE r.view = 'edge' AND c.event_code IS NOT NULL GROUP BY r.request_id, c.event_code"""),
    "view_edge_latency_stats": _over_calls(_box(
        "request_id, event_code",
        f"(SELECT * FROM {_selected('edge', ['trace_id', 'service_name', 'callee'], ['trace_id', 'service_name', 'callee'])} WHERE event_code IS NOT NULL)",
    )),
    "unpaired_requests": f"""
        SELECT seq, event_provider,
               CASE WHEN event_provider IS NULL THEN 'null_provider'
                    WHEN event_time IS NULL THEN 'bad_request_time'
                    WHEN response_seq IS NULL THEN 'no_later_response'
                    ELSE 'bad_response_time' END AS reason
        FROM ({PAIRING_SQL}) WHERE is_request AND duration_ms IS NULL""",
    "shared_responses": f"""
        SELECT response_seq, any_value(event_provider) AS event_provider, count(*)::BIGINT AS requests,
               min(seq) AS first_request_seq, max(seq) AS last_request_seq
        FROM ({PAIRING_SQL}) WHERE is_request AND response_seq IS NOT NULL GROUP BY response_seq HAVING count(*) >= 2""",
    "late_line_report": f"""
        WITH l AS (SELECT DISTINCT * FROM log_lines),
        t AS (SELECT source_file, (epoch_us(ingested_at) - epoch_us({EVENT_TIME_SQL})) / 1e6 AS late FROM l)
        SELECT source_file, count(*)::BIGINT AS lines, count(late)::BIGINT AS timed_lines,
               count(*) FILTER (WHERE late > 300)::BIGINT AS late_lines, max(late) AS max_lateness_s
        FROM t GROUP BY ALL""",
    "call_record_defects": f"""
        SELECT seq, {_call_time('timestamp')} IS NULL AS bad_time, {_duration('call_duration')} IS NULL AS bad_duration,
               timestamp, call_duration
        FROM (SELECT DISTINCT * FROM call_records)
        WHERE {_call_time('timestamp')} IS NULL OR {_duration('call_duration')} IS NULL""",
}


# Density grid per group: Silverman bandwidth, 50 points from min to max, Gaussian kernel.
def _density(keys: str, source: str) -> str:
    return f"""
WITH v AS (SELECT {keys}, duration_ms AS v FROM {source} WHERE duration_ms IS NOT NULL),
g AS (SELECT {keys}, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS s,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v GROUP BY ALL),
b AS (SELECT *, 0.9 * (CASE WHEN iqr = 0 THEN s ELSE least(s, iqr / 1.34) END) * pow(n, -0.2) AS h
      FROM g WHERE n >= 2),
p AS (SELECT b.*, i AS point, lo + i * (hi - lo) / 49 AS x FROM b, range(50) t(i) WHERE h > 0)
SELECT p.{keys.replace(', ', ', p.')}, p.point::INT AS point, p.x,
       sum(exp(-(((p.x - v.v) / p.h) ^ 2) / 2) / sqrt(2 * pi())) / any_value(p.n * p.h) AS density
FROM p JOIN v USING ({keys}) GROUP BY p.{keys.replace(', ', ', p.')}, p.point, p.x
"""


_CLOSURE = f"""
WITH RECURSIVE e AS (SELECT DISTINCT service_name AS src, callee AS dst FROM ({_EDGES})),
walk(service, dependency, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.service, e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.dependency WHERE w.hops < 64
)
SELECT service, dependency, min(hops)::INT AS hops FROM walk GROUP BY ALL
"""

_LATE_RULE = f"""
WITH c AS ({CALLS_SQL}),
m AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM c)
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start, service_name, callee, count(*)::BIGINT AS calls
FROM m WHERE timestamp IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL
  AND (before IS NULL OR timestamp >= before - INTERVAL 10 MINUTE)
GROUP BY ALL
"""

_RAW_TEXT = "CASE WHEN {c} IN ('', 'NA', 'null', 'None') THEN NULL ELSE {c} END AS {c}"

ORACLES.update({
    "provider_pairing_quality": f"""
        WITH p AS ({PAIRING_SQL}),
        shared AS (SELECT response_seq FROM p WHERE is_request AND response_seq IS NOT NULL
                   GROUP BY response_seq HAVING count(*) >= 2)
        SELECT event_provider, count(*)::BIGINT AS client_lines,
               count(*) FILTER (WHERE is_request)::BIGINT AS requests,
               count(*) FILTER (WHERE is_response)::BIGINT AS responses,
               count(*) FILTER (WHERE is_request AND duration_ms IS NOT NULL)::BIGINT AS calls,
               (count(*) FILTER (WHERE is_request) - count(*) FILTER (WHERE is_request AND duration_ms IS NOT NULL))::BIGINT AS unpaired,
               count(*) FILTER (WHERE is_request AND duration_ms IS NOT NULL
                                AND response_seq IN (SELECT response_seq FROM shared))::BIGINT AS shared_calls,
               count(*) FILTER (WHERE is_request AND duration_ms < 0)::BIGINT AS negative_calls
        FROM p WHERE event_provider IS NOT NULL GROUP BY ALL""",
    "quarantine_bad_lines": f"""
        SELECT seq, CASE WHEN event_provider IS NULL THEN 'null_provider' ELSE 'bad_time' END AS reason,
               timestamp, event_provider, message
        FROM (SELECT DISTINCT * FROM log_lines)
        WHERE (contains(message, '-> Client') OR contains(message, '<- Client'))
          AND (event_provider IS NULL OR {EVENT_TIME_SQL} IS NULL)""",
    "heavy_hitter_providers": """
        WITH l AS (SELECT DISTINCT * FROM log_lines), n AS (SELECT count(*) AS total FROM l)
        SELECT event_provider, count(*)::BIGINT AS lines_est FROM l, n WHERE event_provider IS NOT NULL
        GROUP BY event_provider, total HAVING count(*) >= total * 0.01""",
    "write_calls_by_day": f"""
        SELECT seq, timestamp::DATE AS day, timestamp, service_name, event_code, event_provider, trace_id,
               transaction_id, message, callee, duration_ms FROM ({PREPARE_CALLS_SQL})""",
    "stream_prepare_calls": PREPARE_CALLS_SQL,
    "prepare_calls_incremental": PREPARE_CALLS_SQL,
    "merge_call_records": CALLS_SQL,
    "stream_method_counts": _over_calls(
        "SELECT event_code, count(*)::BIGINT AS calls FROM calls WHERE event_code IS NOT NULL GROUP BY ALL"),
    "stream_edge_counts_windowed": _LATE_RULE,
    "edge_history_daily_upsert": _over_calls("""
        SELECT timestamp::DATE AS day, service_name, callee, count(*)::BIGINT AS calls, avg(duration_ms) AS avg_ms
        FROM calls WHERE timestamp IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL GROUP BY ALL"""),
    "serve_startup": _over_calls(f"""
        SELECT count(*)::BIGINT AS num_records, strftime(min(timestamp), '%Y-%m-%d %H:%M:%S') AS first_timestamp,
               strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS last_timestamp,
               floor(epoch_ms(min(timestamp)) / 1000)::BIGINT AS min_timestamp,
               floor(epoch_ms(max(timestamp)) / 1000)::BIGINT AS max_timestamp,
               any_value(r.incoming_min) AS incoming_min, any_value(r.incoming_max) AS incoming_max
        FROM calls, ({_RANGE}) r"""),
    "run_prepare_and_summarize": f"""
        WITH c AS ({PREPARE_CALLS_SQL})
        SELECT (SELECT count(*) FROM log_lines)::BIGINT AS rows_in, count(*)::BIGINT AS rows_out,
               count(*)::BIGINT AS num_records, strftime(min(timestamp), '%Y-%m-%d %H:%M:%S') AS first_timestamp,
               strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS last_timestamp,
               floor(epoch_ms(min(timestamp)) / 1000)::BIGINT AS min_timestamp,
               floor(epoch_ms(max(timestamp)) / 1000)::BIGINT AS max_timestamp FROM c""",
    "trace_summary": _over_calls(f"""
        WITH d AS ({_depths('trace_id', 'calls')}),
        s AS (SELECT trace_id, count(DISTINCT x) AS services FROM
              (SELECT trace_id, unnest([service_name, callee]) AS x FROM calls WHERE trace_id IS NOT NULL) GROUP BY ALL)
        SELECT c.trace_id, count(*)::BIGINT AS calls, any_value(coalesce(s.services, 0))::BIGINT AS services,
               count(DISTINCT c.transaction_id)::BIGINT AS spans, min(c.timestamp) AS first_time,
               max(c.timestamp) AS last_time, sum(c.duration_ms) AS total_ms,
               (SELECT max(depth) FROM d WHERE d.trace_id = c.trace_id)::INT AS max_depth
        FROM calls c LEFT JOIN s USING (trace_id) WHERE c.trace_id IS NOT NULL GROUP BY c.trace_id"""),
    "latency_outlier_calls": _over_calls(f"""
        WITH g AS (SELECT * FROM calls WHERE trace_id IS NOT NULL AND service_name IS NOT NULL
                   AND callee IS NOT NULL AND event_code IS NOT NULL AND duration_ms IS NOT NULL),
        q AS (SELECT trace_id, service_name, callee, event_code, quantile_cont(duration_ms, 0.25) AS q1,
                     quantile_cont(duration_ms, 0.75) AS q3 FROM g GROUP BY ALL)
        SELECT g.seq, g.trace_id, g.service_name, g.callee, g.event_code, g.duration_ms,
               CASE WHEN g.duration_ms < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
        FROM g JOIN q USING (trace_id, service_name, callee, event_code)
        WHERE g.duration_ms < q.q1 - 1.5 * (q.q3 - q.q1) OR g.duration_ms > q.q3 + 1.5 * (q.q3 - q.q1)"""),
    "latency_density": _over_calls(_density(
        "trace_id, service_name, callee, event_code",
        "(SELECT * FROM calls WHERE trace_id IS NOT NULL AND service_name IS NOT NULL AND callee IS NOT NULL AND event_code IS NOT NULL)",
    )),
    "view_edge_latency_density": _over_calls(_density(
        "request_id, event_code",
        f"(SELECT * FROM {_selected('edge', ['trace_id', 'service_name', 'callee'], ['trace_id', 'service_name', 'callee'])} WHERE event_code IS NOT NULL)",
    )),
    "view_span_call_graph_edges": _over_calls(f"""
        SELECT request_id, service_name, callee, event_code, avg(duration_ms) AS avg_ms,
               {_label('avg(duration_ms)', 'event_code')} AS label
        FROM {_selected('span', ['transaction_id'], ['transaction_id'])}
        WHERE service_name IS NOT NULL AND callee IS NOT NULL AND event_code IS NOT NULL
        GROUP BY request_id, service_name, callee, event_code"""),
    "view_dependency_nodes": _over_calls(f"""
        WITH g AS (SELECT r.request_id, r.trace_id AS sel, c.* FROM {_REQ} r JOIN calls c
                   ON {_within('c.timestamp', 'r.start_s', 'r.end_s')}
                   WHERE r.view = 'trace' AND c.service_name IS NOT NULL AND c.callee IS NOT NULL),
        n AS (SELECT DISTINCT request_id, unnest([service_name, callee]) AS service FROM g),
        i AS (SELECT request_id, callee AS service, count(*) AS c FROM g GROUP BY ALL),
        hit AS (SELECT DISTINCT r.request_id, unnest([c.service_name, c.callee]) AS service
                FROM {_REQ} r JOIN calls c ON c.trace_id = r.trace_id
                WHERE r.view = 'trace' AND {_within('c.timestamp', 'r.start_s', 'r.end_s')}),
        r AS ({_RANGE})
        SELECT n.request_id, n.service, coalesce(i.c, 0)::BIGINT AS incoming_calls,
               CASE WHEN r.incoming_max = r.incoming_min THEN 0.0
                    ELSE (coalesce(i.c, 0) - r.incoming_min)::DOUBLE / (r.incoming_max - r.incoming_min) END AS load,
               EXISTS (SELECT 1 FROM hit h WHERE h.request_id = n.request_id AND h.service = n.service) AS in_trace
        FROM n LEFT JOIN i USING (request_id, service), r"""),
    "transitive_dependencies": _over_calls(_CLOSURE),
    "global_service_depths": _over_calls(f"""
        WITH e AS ({_EDGES}),
        g AS (SELECT 'all' AS k, service_name, callee FROM e),
        d AS ({_depths('k', 'g')})
        SELECT n.service, coalesce(d.depth, 0)::INT AS depth, d.depth IS NOT NULL AS reachable
        FROM ({_NODES}) n LEFT JOIN d USING (service)"""),
    "dependency_cycles": _over_calls(f"""
        WITH t AS ({_CLOSURE}),
        m AS (SELECT a.service, a.dependency AS member FROM t a JOIN t b
              ON a.service = b.dependency AND a.dependency = b.service)
        SELECT service, least(service, min(member)) AS group_id,
               (count(DISTINCT member) FILTER (WHERE member <> service) + 1)::INT AS size,
               EXISTS (SELECT 1 FROM calls c WHERE c.service_name = m.service AND c.callee = m.service) AS self_call
        FROM m GROUP BY service"""),
})

# Own time by cutting every call's run at the ends of its nested calls: a piece is waited for if some nested call covers it.
SELF_TIME_SQL = _over_calls("""
WITH t AS (SELECT seq, callee, event_code, epoch_ms(timestamp)::DOUBLE AS a, duration_ms AS d FROM calls
           WHERE timestamp IS NOT NULL AND duration_ms >= 0),
n AS (SELECT p.seq, greatest(c.a - p.a, 0) AS s, least(c.a - p.a + c.d, p.d) AS e
      FROM (SELECT DISTINCT * FROM call_links) l JOIN t c ON c.seq = l.seq JOIN t p ON p.seq = l.parent_seq
      WHERE l.seq <> l.parent_seq AND least(c.a - p.a + c.d, p.d) > greatest(c.a - p.a, 0)),
cuts AS (SELECT seq, s AS x FROM n UNION SELECT seq, e FROM n),
pieces AS (SELECT seq, x, lead(x) OVER (PARTITION BY seq ORDER BY x) AS y FROM cuts),
waits AS (SELECT seq, sum(y - x) AS w FROM pieces p
          WHERE y IS NOT NULL AND EXISTS (SELECT 1 FROM n WHERE n.seq = p.seq AND n.s <= p.x AND n.e >= p.y) GROUP BY seq)
SELECT callee, event_code, count(*)::BIGINT AS calls, sum(d) AS total_ms, sum(d - coalesce(w, 0)) AS self_ms
FROM t LEFT JOIN waits USING (seq) WHERE callee IS NOT NULL AND event_code IS NOT NULL GROUP BY ALL""")

# What each request selects, by joining it to all of its calls.
ANSWERS_SQL = _over_calls(f"""
SELECT r.request_id, r.view, count(c.seq)::BIGINT AS calls,
       count(DISTINCT CASE WHEN c.service_name IS NOT NULL AND c.callee IS NOT NULL THEN (c.service_name, c.callee) END)::BIGINT AS edges,
       count(DISTINCT c.event_code)::BIGINT AS methods, avg(c.duration_ms) AS avg_ms
FROM view_requests r LEFT JOIN calls c ON r.view = 'histogram' OR ({_within('c.timestamp', 'r.start_s', 'r.end_s')} AND CASE r.view
       WHEN 'trace' THEN c.trace_id = r.trace_id WHEN 'span' THEN c.transaction_id = r.transaction_id
       WHEN 'heatmap' THEN c.service_name = r.service_name
       WHEN 'edge' THEN c.trace_id = r.trace_id AND c.service_name = r.service_name AND c.callee = r.callee END)
GROUP BY r.request_id, r.view""")

ORACLES |= {"service_self_time": SELF_TIME_SQL, "answer_view_requests": ANSWERS_SQL}
