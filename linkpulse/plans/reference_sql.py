"""What the ready-made jobs return, stated as DuckDB SQL over the stored tables.

Each constant is an independent statement of one job's result with the default
parameters (the whole recorded hour, 5-second ticks, 300-second windows), over
views named after the tables. The test suite runs both engines on small data
and compares. Shared fragments are built first, then one statement per job.
"""

# The whole recorded hour, both ends inclusive.
HOUR_START = "TIMESTAMPTZ '2026-03-02 07:00:00+00'"
HOUR_END = "TIMESTAMPTZ '2026-03-02 08:00:00+00'"
IN_HOUR = f"time BETWEEN {HOUR_START} AND {HOUR_END}"
# 2026-03-02 07:00:00 UTC in epoch seconds: replay start and window origin.
ORIGIN_EPOCH = 1772434800
WINDOW_SECONDS = 300


def _nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def _json_float(key: str) -> str:
    number = f"CAST(CAST(json_extract(j, '$.{key}') AS DOUBLE) AS FLOAT)"
    return f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {_nan_null(number)} END"


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


# Strict wire time: two-digit fields, a real calendar instant, read as UTC.
_TIME_TEXT = "json_extract_string(j, '$.time')"
WIRE_TIME = (
    f"CASE WHEN json_type(j, '$.time') = 'VARCHAR' "
    f"AND regexp_full_match({_TIME_TEXT}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    f"THEN timezone('UTC', try_strptime({_TIME_TEXT}, '%d/%m/%Y %H:%M:%S')) END"
)

# Every topic message decoded into the eight event fields.
DECODED_TOPIC = f"""
SELECT msg_partition, msg_offset, msg_time,
  CASE WHEN json_type(j, '$.name') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(j, '$.name') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.name') AS INTEGER) END AS name,
  {_json_text('origin')} AS origin,
  {_json_text('destination')} AS destination,
  {WIRE_TIME} AS time,
  {_json_text('link')} AS link,
  {_json_float('position')} AS position,
  {_json_float('spacing')} AS spacing,
  {_json_float('speed')} AS speed
FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
      FROM position_topic)
"""

# Log rows the replay sends, as events stamped from the replay start.
LOG_EVENTS = f"""
SELECT CAST(name AS INTEGER) AS name, orig AS origin, dest AS destination,
  to_timestamp({ORIGIN_EPOCH} + t) AS time, link,
  CAST(x AS FLOAT) AS position, CAST(s AS FLOAT) AS spacing, CAST(v AS FLOAT) AS speed
FROM vehicle_log
WHERE t >= 0 AND t < 3600 AND t % 5 = 0 AND (link IS NULL OR link <> 'waiting at origin node')
"""


def _cells(events: str) -> str:
    return f"""
SELECT time, link, count(name) AS vcount, avg({_nan_null('CAST(speed AS DOUBLE)')}) AS vspeed
FROM ({events}) WHERE time IS NOT NULL GROUP BY time, link
"""


def _fewest(cells: str) -> str:
    return f"""
WITH c AS ({cells})
SELECT DISTINCT link, vcount FROM c WHERE vcount = (SELECT min(vcount) FROM c)
"""


def _highest(cells: str) -> str:
    return f"""
WITH c AS (SELECT link, {_nan_null('vspeed')} AS vspeed FROM ({cells}))
SELECT DISTINCT link, vspeed FROM c WHERE vspeed = (SELECT max(vspeed) FROM c)
"""


def _spread(positions: str) -> str:
    p = _nan_null("CAST(position AS DOUBLE)")
    return f"SELECT link, max({p}) - min({p}) AS distance FROM ({positions}) GROUP BY link"


def _longest(positions: str) -> str:
    return f"""
WITH d AS ({_spread(positions)})
SELECT link, distance FROM d WHERE distance = (SELECT max(distance) FROM d)
"""


def _with_window(source: str) -> str:
    return f"""
SELECT *, to_timestamp({ORIGIN_EPOCH} + {WINDOW_SECONDS} * floor((epoch(time) - {ORIGIN_EPOCH}) / {WINDOW_SECONDS}))
  AS window_start
FROM {source} WHERE time IS NOT NULL
"""


STORE_IN_HOUR = f"SELECT * FROM link_stats_store WHERE {IN_HOUR}"
RAW_IN_HOUR = f"SELECT * FROM raw_positions WHERE {IN_HOUR}"
LOG_EVENTS_IN_HOUR = f"SELECT * FROM ({LOG_EVENTS}) WHERE {IN_HOUR}"
TOPIC_EVENTS_IN_HOUR = f"SELECT * FROM ({DECODED_TOPIC}) WHERE {IN_HOUR}"

LINK_STATS_FROM_LOG = _cells(LOG_EVENTS)
FEWEST_VEHICLES_FROM_LOG = _fewest(_cells(LOG_EVENTS_IN_HOUR))
HIGHEST_SPEED_FROM_LOG = _highest(_cells(LOG_EVENTS_IN_HOUR))
LONGEST_ROUTES_FROM_LOG = _longest(LOG_EVENTS_IN_HOUR)

REPLAY_OUTCOME_COUNTS = """
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE WHEN t IS NULL OR t < 0 OR t % 5 <> 0 THEN 'off_grid'
              WHEN t >= 3600 THEN 'beyond_horizon'
              WHEN link = 'waiting at origin node' THEN 'waiting'
              ELSE 'sent' END AS outcome
  FROM vehicle_log)
GROUP BY outcome
"""

LOG_AS_CSV_ROWS = "SELECT name, dn, orig, dest, t, link, x, s, v FROM vehicle_log"

LINK_STATS_FROM_TOPIC = _cells(DECODED_TOPIC)
FEWEST_VEHICLES_FROM_TOPIC = _fewest(_cells(TOPIC_EVENTS_IN_HOUR))
HIGHEST_SPEED_FROM_TOPIC = _highest(_cells(TOPIC_EVENTS_IN_HOUR))
LONGEST_ROUTES_FROM_TOPIC = _longest(TOPIC_EVENTS_IN_HOUR)

BAD_MESSAGES = f"""
SELECT msg_partition, msg_offset, value, reason FROM (
  SELECT msg_partition, msg_offset, value,
    CASE WHEN j IS NULL THEN 'unparseable'
         WHEN ({WIRE_TIME}) IS NULL THEN 'bad_time' END AS reason
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
        FROM position_topic))
WHERE reason IS NOT NULL
"""

LATE_MESSAGES = f"""
SELECT msg_partition, msg_offset, time AS event_time, max_earlier_time,
  epoch(max_earlier_time) - epoch(time) AS lateness_seconds
FROM (SELECT *, max(time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_time
      FROM ({DECODED_TOPIC}))
WHERE time < max_earlier_time
"""

REPEATED_PAYLOADS = """
SELECT value, count(*) AS copies, min(msg_time) AS first_msg_time
FROM position_topic WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

UNKNOWN_LINK_COUNTS = f"""
SELECT link, count(*) AS messages FROM ({DECODED_TOPIC})
WHERE link IS NOT NULL AND link NOT IN (SELECT link FROM road_links)
GROUP BY link
"""

CONSUMER_POSITIONS = """
SELECT msg_partition, max(msg_offset) + 1 AS next_offset, count(*) AS messages
FROM position_topic GROUP BY msg_partition
"""

STATS_IN_HOUR = f"SELECT doc_id, time, link, vcount, vspeed FROM ({STORE_IN_HOUR})"
POSITIONS_IN_HOUR = (
    "SELECT doc_id, name, origin, destination, time, link, position, spacing, speed "
    f"FROM ({RAW_IN_HOUR})"
)
FEWEST_VEHICLES_IN_HOUR = _fewest(STORE_IN_HOUR)
HIGHEST_SPEED_IN_HOUR = _highest(STORE_IN_HOUR)
LONGEST_ROUTES_IN_HOUR = _longest(RAW_IN_HOUR)

LINKS_RANKED_BY_DISTANCE = f"""
SELECT link, distance,
  CASE WHEN distance IS NOT NULL THEN rank() OVER (ORDER BY distance DESC) END AS rank
FROM ({_spread(RAW_IN_HOUR)})
"""

PERIOD_REPORT = f"""
SELECT 'fewest_vehicles' AS question, link, CAST(vcount AS DOUBLE) AS value FROM ({FEWEST_VEHICLES_IN_HOUR})
UNION ALL SELECT 'highest_speed', link, vspeed FROM ({HIGHEST_SPEED_IN_HOUR})
UNION ALL SELECT 'longest_routes', link, distance FROM ({LONGEST_ROUTES_IN_HOUR})
"""

LINK_SUMMARY_IN_HOUR = f"""
WITH s AS (SELECT link, count(*) AS cells, min(vcount) AS min_vcount,
                  max({_nan_null('vspeed')}) AS max_vspeed
           FROM ({STORE_IN_HOUR}) GROUP BY link),
     d AS ({_spread(RAW_IN_HOUR)})
SELECT CASE WHEN s.cells IS NOT NULL THEN s.link ELSE d.link END AS link,
       coalesce(s.cells, 0) AS cells, s.min_vcount, s.max_vspeed, d.distance
FROM s FULL OUTER JOIN d ON s.link IS NOT DISTINCT FROM d.link
"""

LINKS_WITHOUT_VEHICLES_IN_HOUR = f"""
SELECT link FROM road_links
WHERE link NOT IN (SELECT link FROM ({STORE_IN_HOUR}) WHERE vcount > 0 AND link IS NOT NULL)
"""

STALE_LINKS = """
SELECT link, max(time) AS newest_time FROM link_stats_store WHERE link IN (SELECT link FROM road_links)
GROUP BY link HAVING max(time) < TIMESTAMPTZ '2026-03-02 07:59:50+00'
"""

FEWEST_VEHICLES_PER_WINDOW = f"""
WITH c AS ({_with_window('link_stats_store')}),
     m AS (SELECT window_start, min(vcount) AS m FROM c GROUP BY window_start)
SELECT DISTINCT c.window_start, c.link, c.vcount FROM c JOIN m
  ON c.window_start = m.window_start AND c.vcount = m.m
"""

HIGHEST_SPEED_PER_WINDOW = f"""
WITH c AS (SELECT window_start, link, {_nan_null('vspeed')} AS vspeed FROM ({_with_window('link_stats_store')})),
     m AS (SELECT window_start, max(vspeed) AS m FROM c GROUP BY window_start)
SELECT DISTINCT c.window_start, c.link, c.vspeed FROM c JOIN m
  ON c.window_start = m.window_start AND c.vspeed = m.m
"""

LONGEST_ROUTES_PER_WINDOW = f"""
WITH d AS (SELECT window_start, link,
                  max({_nan_null('CAST(position AS DOUBLE)')}) - min({_nan_null('CAST(position AS DOUBLE)')}) AS distance
           FROM ({_with_window('raw_positions')}) GROUP BY window_start, link),
     m AS (SELECT window_start, max(distance) AS m FROM d GROUP BY window_start)
SELECT d.window_start, d.link, d.distance FROM d JOIN m
  ON d.window_start = m.window_start AND d.distance = m.m
"""

LATEST_STORED_CELLS = """
SELECT doc_id, time, link, vcount, vspeed FROM (
  SELECT *, row_number() OVER (PARTITION BY time, link ORDER BY doc_id DESC) AS rn FROM link_stats_store)
WHERE rn = 1
"""

DISTINCT_RAW_EVENTS = """
SELECT min(doc_id) AS first_doc_id, name, origin, destination, time, link, position, spacing, speed,
       count(*) AS copies
FROM raw_positions
GROUP BY name, origin, destination, time, link, position, spacing, speed
"""

LINK_STATS_FROM_RAW = _cells("SELECT * FROM raw_positions")
LINK_STATS_FROM_DISTINCT_RAW = _cells("SELECT DISTINCT * EXCLUDE (doc_id) FROM raw_positions")

STORE_DRIFT = f"""
WITH s AS (SELECT time, link, vcount AS store_vcount, {_nan_null('vspeed')} AS store_vspeed
           FROM ({LATEST_STORED_CELLS})),
     r AS (SELECT time, link, vcount AS raw_vcount, vspeed AS raw_vspeed FROM ({LINK_STATS_FROM_RAW}))
SELECT coalesce(s.time, r.time) AS time, CASE WHEN s.time IS NOT NULL THEN s.link ELSE r.link END AS link,
       store_vcount, store_vspeed, raw_vcount, raw_vspeed
FROM s FULL OUTER JOIN r ON s.time = r.time AND s.link IS NOT DISTINCT FROM r.link
WHERE s.time IS NULL OR r.time IS NULL OR store_vcount <> raw_vcount
   OR (store_vspeed IS NULL) <> (raw_vspeed IS NULL)
   OR abs(store_vspeed - raw_vspeed) > 1e-9 * greatest(abs(store_vspeed), abs(raw_vspeed))
"""

MERGED_LINK_STATS = f"""
WITH f AS ({LINK_STATS_FROM_TOPIC})
SELECT time, link, vcount, vspeed FROM link_stats_store s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.time = s.time AND f.link IS NOT DISTINCT FROM s.link)
UNION ALL SELECT time, link, vcount, vspeed FROM f
"""

DECODED_TOPIC_ROWS = (
    f"SELECT name, origin, destination, time, link, position, spacing, speed FROM ({DECODED_TOPIC})"
)

ARCHIVED_TOPIC_ROWS = (
    "SELECT name, origin, destination, time, link, position, spacing, speed, "
    f"CAST(timezone('UTC', time) AS DATE) AS event_date FROM ({DECODED_TOPIC})"
)

TAILED_TOPIC_ROWS = f"""
SELECT msg_partition, msg_offset,
  CASE WHEN json_type(j, '$.name') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(j, '$.name') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.name') AS INTEGER) END AS name,
  {_json_text('origin')} AS origin,
  {_json_text('destination')} AS destination,
  {_json_text('time')} AS time,
  {_json_text('link')} AS link,
  {_json_float('position')} AS position,
  {_json_float('spacing')} AS spacing,
  {_json_float('speed')} AS speed
FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
      FROM position_topic)
"""

DWELL_TIMES_PER_LINK = """
SELECT link, count(*) AS vehicles, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds FROM (
  SELECT name, link, epoch(max(time)) - epoch(min(time)) AS seconds
  FROM raw_positions WHERE time IS NOT NULL AND name IS NOT NULL AND link IS NOT NULL
  GROUP BY name, link)
GROUP BY link
"""

# A window of 300 seconds has 60 ticks.
DENSITY_PER_WINDOW = f"""
WITH c AS ({_with_window(f"({LINK_STATS_FROM_DISTINCT_RAW})")}),
     w AS (SELECT window_start, link, sum(vcount) / 60.0 AS mean_vehicles FROM c WHERE link IS NOT NULL
           GROUP BY window_start, link)
SELECT w.window_start, w.link, w.mean_vehicles,
       w.mean_vehicles / (r.length * r.lanes) AS density,
       w.mean_vehicles / (r.length * r.lanes) / r.jam_density AS jam_ratio
FROM w JOIN road_links r ON w.link = r.link
"""

TRIPS_PER_VEHICLE = """
SELECT name, min(time) AS first_time, max(time) AS last_time,
       epoch(max(time)) - epoch(min(time)) AS seconds, count(*) AS observations,
       count(DISTINCT link) AS links
FROM (SELECT DISTINCT * EXCLUDE (doc_id) FROM raw_positions) WHERE time IS NOT NULL AND name IS NOT NULL
GROUP BY name
"""

SPEED_INDEX_PER_WINDOW = f"""
WITH c AS ({_with_window(f"({LINK_STATS_FROM_RAW})")}),
     w AS (SELECT window_start, link, avg({_nan_null('vspeed')}) AS mean_speed FROM c WHERE link IS NOT NULL
           GROUP BY window_start, link)
SELECT w.window_start, w.link, w.mean_speed, w.mean_speed / r.free_flow_speed AS speed_index
FROM w JOIN road_links r ON w.link = r.link
WHERE w.mean_speed IS NOT NULL
"""

DEMAND_PER_INTERVAL = """
SELECT orig, dest, t_start, t_start + 30 AS t_end, CAST(sum(dn) AS BIGINT) AS vehicles, sum(dn) / 30.0 AS demand
FROM (SELECT DISTINCT name, orig, dest, dn, CAST(floor(t / 30) AS BIGINT) * 30 AS t_start FROM vehicle_log l
      WHERE t = (SELECT min(t) FROM vehicle_log e WHERE e.name = l.name))
GROUP BY orig, dest, t_start
"""

DRIVEN_ROUTES = """
WITH o AS (SELECT DISTINCT name, time, p.link, length FROM raw_positions p JOIN road_links r ON p.link = r.link
           WHERE name IS NOT NULL AND time IS NOT NULL),
     c AS (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY time, link) AS before FROM o),
     v AS (SELECT name, list(link ORDER BY time, link) AS route, sum(length) AS route_length
           FROM c WHERE before IS DISTINCT FROM link GROUP BY name)
SELECT route, count(*) AS vehicles, min(route_length) AS route_length FROM v GROUP BY route
"""

# Per network link, runs of ticks at most 5 seconds apart whose mean speed is below half the free-flow speed.
CONGESTION_EPISODES = f"""
WITH slow AS (
  SELECT link, time, avg(CAST(speed AS DOUBLE)) AS vspeed
  FROM ({DECODED_TOPIC}) JOIN road_links USING (link)
  WHERE time IS NOT NULL AND speed IS NOT NULL
  GROUP BY link, time, free_flow_speed HAVING vspeed < 0.5 * free_flow_speed
), marked AS (
  SELECT *, coalesce(time - lag(time) OVER w <= INTERVAL 5 SECOND, false) AS goes_on FROM slow WINDOW w AS (PARTITION BY link ORDER BY time)
), numbered AS (
  SELECT *, sum(CAST(NOT goes_on AS INTEGER)) OVER (PARTITION BY link ORDER BY time) AS episode FROM marked
)
SELECT link, min(time) AS start_time, max(time) AS end_time, count(*) AS cells, min(vspeed) AS min_vspeed
FROM numbered GROUP BY link, episode
"""

# The three questions for every period between two of the hour's thirteen five-minute marks.
ANSWERS_PER_PERIOD = f"""
WITH marks AS (SELECT to_timestamp({ORIGIN_EPOCH} + {WINDOW_SECONDS} * i) AS mark FROM range(13) r(i)),
periods AS (SELECT a.mark AS period_start, b.mark AS period_end FROM marks a JOIN marks b ON a.mark < b.mark),
facts AS (
  SELECT period_start, period_end, 'fewest_vehicles' AS question, link, -CAST(min(vcount) AS DOUBLE) AS score
  FROM periods JOIN link_stats_store ON time BETWEEN period_start AND period_end GROUP BY ALL
  UNION ALL
  SELECT period_start, period_end, 'highest_speed', link, max({_nan_null('vspeed')})
  FROM periods JOIN link_stats_store ON time BETWEEN period_start AND period_end GROUP BY ALL
  UNION ALL
  SELECT period_start, period_end, 'longest_routes', link,
    max({_nan_null('CAST(position AS DOUBLE)')}) - min({_nan_null('CAST(position AS DOUBLE)')})
  FROM periods JOIN raw_positions ON time BETWEEN period_start AND period_end GROUP BY ALL
)
SELECT period_start, period_end, question, link, abs(score) AS value FROM facts
WHERE score IS NOT NULL
QUALIFY score = max(score) OVER (PARTITION BY period_start, period_end, question)
"""

# Statistics per minute, quarter hour and hour over messages whose text did not arrive in the ten minutes before.
ROLLED_UP_STATS = f"""
WITH arrivals AS (
  SELECT *, lag(msg_time) OVER (PARTITION BY value ORDER BY msg_time) AS before
  FROM ({DECODED_TOPIC.replace('SELECT msg_partition', 'SELECT value, msg_partition', 1)}) WHERE time IS NOT NULL
)
SELECT level, to_timestamp(level * floor(epoch(time) / level)) AS window_start, link,
  count(name) AS vcount, avg(CAST(speed AS DOUBLE)) AS vspeed
FROM arrivals, (VALUES (60), (900), (3600)) levels(level)
WHERE before IS NULL OR msg_time - before > INTERVAL 600 SECOND
GROUP BY ALL
"""

# What each allowed delay, in seconds, would lose: events later than it, and cells made of such events.
DELAY_COSTS = f"""
WITH events AS (SELECT msg_time, time, link FROM ({DECODED_TOPIC}) WHERE time IS NOT NULL),
late AS (
  SELECT time, link, coalesce(epoch(max(time) OVER (
    ORDER BY msg_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) - epoch(time), 0) AS seconds
  FROM events
), cells AS (
  SELECT delay, time, link, count_if(seconds > delay) AS lost, count(*) AS events
  FROM late, (VALUES (0), (60), (300), (600), (1200), (1800)) delays(delay) GROUP BY ALL
)
SELECT delay AS delay_seconds, CAST(sum(lost) AS BIGINT) AS lost_events,
  count_if(lost > 0 AND lost < events) AS changed_cells, count_if(lost = events) AS lost_cells
FROM cells GROUP BY delay
"""

# Statistics of the stored positions without those of vehicles 2 and 3.
STATS_WITHOUT_FORGOTTEN = _cells("SELECT * FROM raw_positions WHERE name IS NULL OR name NOT IN (2, 3)")
