"""Reference SQL (DuckDB) for queries whose result plain SQL can state.

Each constant computes the same result as the query of the same name in
``plans.queries`` over tables registered as views under their names.  The
grid and polyline rules are spelled out again in SQL from the same
constants, so the comparison checks the Spark expressions, not a shared
implementation.
"""

from __future__ import annotations

from ..functions.grid import EARTH_RADIUS_M, Grid
from ..functions.hashing import duckdb_hash_sql
from ..functions.polyline import JSON_NUMBER

_G = Grid()
_E = repr(_G.edge_m)
_RC = repr(EARTH_RADIUS_M * _G.cos_lat0)
_KY = repr(_G.cos_lat0 * _G.edge_m)


def _cells_sql(vals: str, res: int = _G.res) -> str:
    """DuckDB list expression: one token per ``[lon, lat, ...]`` element of ``vals``."""
    qf = f"(({_RC} * radians(x[1]) / {_E}) * sqrt(3.0) / 3.0 - ({EARTH_RADIUS_M!r} * sin(radians(x[2])) / {_KY}) / 3.0)"
    rf = f"(2.0 * ({EARTH_RADIUS_M!r} * sin(radians(x[2])) / {_KY}) / 3.0)"
    step1 = f"list_transform({vals}, lambda x: struct_pack(qf := {qf}, rf := {rf}))"
    step2 = (
        f"list_transform({step1}, lambda a: struct_pack(qf := a.qf, rf := a.rf, sf := -a.qf - a.rf, "
        "q := floor(a.qf + 0.5), r := floor(a.rf + 0.5), s := floor(-a.qf - a.rf + 0.5)))"
    )
    fix_q = "(abs(b.q - b.qf) > abs(b.r - b.rf) AND abs(b.q - b.qf) > abs(b.s - b.sf))"
    q = f"CAST(CAST(CASE WHEN {fix_q} THEN -b.r - b.s ELSE b.q END AS BIGINT) AS VARCHAR)"
    r = f"CAST(CAST(CASE WHEN {fix_q} THEN b.r WHEN abs(b.r - b.rf) > abs(b.s - b.sf) THEN -b.q - b.s ELSE b.r END AS BIGINT) AS VARCHAR)"
    return f"list_transform({step2}, lambda b: '{res}_' || {q} || '_' || {r})"


_NUM = JSON_NUMBER.replace("'", "''")

#: Every trips row with ``status``, ``n_points`` and ``cells`` (null when invalid).
PARSED_TRIPS_CTE = rf"""
_shape AS (
    SELECT *, regexp_replace(regexp_replace(polyline, '{_NUM}', '0', 'g'), '[ \t\n\r]', '', 'g') AS _s
    FROM trips
),
_vals AS (
    SELECT *, regexp_replace(regexp_replace(_s, '\[0(,0)*\]', 'P', 'g'), '\[\]', 'E', 'g') AS _p,
           TRY_CAST(polyline AS DOUBLE[][]) AS _v
    FROM _shape
),
parsed AS (
    SELECT *,
        CASE
            WHEN polyline IS NULL THEN 'invalid'
            WHEN _s IN ('', '[]', '[[]]') THEN 'empty'
            WHEN NOT regexp_full_match(_p, '\[([PE](,[PE])*)?\]') OR _v IS NULL THEN 'invalid'
            WHEN len(list_filter(_v, lambda x: len(x) < 2 OR x[1] IS NULL OR x[2] IS NULL OR isnan(x[1]) OR isnan(x[2])
                                        OR abs(x[1]) > 180 OR abs(x[2]) > 90)) > 0 THEN 'invalid'
            ELSE 'ok'
        END AS status
    FROM _vals
),
indexed AS (
    SELECT *,
        CASE WHEN status = 'ok' THEN len(_v) WHEN status = 'empty' THEN 0 END AS n_points,
        CASE WHEN status = 'ok' THEN {_cells_sql('_v')} WHEN status = 'empty' THEN []::VARCHAR[] END AS cells
    FROM parsed
)
"""

CELL_FREQUENCIES_SQL = f"""
WITH {PARSED_TRIPS_CTE},
visits AS (SELECT unnest(cells) AS cell FROM indexed WHERE cells IS NOT NULL)
SELECT cell, count(*)::BIGINT AS n FROM visits GROUP BY cell
"""

CORPUS_STATS_SQL = f"""
WITH {PARSED_TRIPS_CTE},
visits AS (SELECT unnest(cells) AS cell FROM indexed WHERE cells IS NOT NULL)
SELECT
    (SELECT count(*) FROM indexed)::BIGINT AS n_trips,
    (SELECT count(*) FROM indexed WHERE status = 'empty')::BIGINT AS n_empty,
    (SELECT count(*) FROM indexed WHERE status = 'invalid')::BIGINT AS n_invalid,
    (SELECT coalesce(sum(n_points), 0) FROM indexed WHERE status = 'ok')::BIGINT AS n_points,
    (SELECT count(DISTINCT cell) FROM visits)::BIGINT AS n_cells,
    (SELECT count(DISTINCT cell) + 5 FROM visits)::BIGINT AS vocab_size
"""

LENGTH_STATS_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT count(*)::BIGINT AS n_trips, avg(len(cells))::DOUBLE AS avg_length,
       max(len(cells))::INTEGER AS max_length, min(len(cells))::INTEGER AS min_length
FROM indexed WHERE len(cells) > 0
"""

BUILD_VOCABULARY_SQL = f"""
WITH {PARSED_TRIPS_CTE},
visits AS (SELECT unnest(cells) AS cell FROM indexed WHERE cells IS NOT NULL),
freq AS (SELECT cell, count(*)::BIGINT AS n FROM visits GROUP BY cell)
SELECT * FROM (VALUES ('[PAD]', 0, NULL::BIGINT), ('[UNK]', 1, NULL), ('[CLS]', 2, NULL), ('[SEP]', 3, NULL), ('[MASK]', 4, NULL))
    AS r(token, token_id, n)
UNION ALL
SELECT cell AS token, (4 + row_number() OVER (ORDER BY n DESC, cell::BLOB))::INTEGER AS token_id, n FROM freq
"""

TOP_CELLS_SQL = f"""
WITH {PARSED_TRIPS_CTE},
visits AS (SELECT unnest(cells) AS cell FROM indexed WHERE cells IS NOT NULL),
freq AS (SELECT cell, count(*)::BIGINT AS n FROM visits GROUP BY cell)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY n DESC, cell::BLOB)::INTEGER AS rank, cell, n FROM freq
) WHERE rank <= 100
"""

POLYLINE_STATUS_REPORT_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT status, missing_data, count(*)::BIGINT AS n_rows, count(DISTINCT trip_id)::BIGINT AS n_trip_ids
FROM indexed GROUP BY status, missing_data
"""

_LATEST = """
latest AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1
)
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH {_LATEST.strip()},
{PARSED_TRIPS_CTE.replace('FROM trips', 'FROM latest')},
b AS (
    SELECT CASE WHEN status = 'invalid' THEN 'invalid' WHEN n_points = 0 THEN '0' WHEN n_points < 10 THEN '1-9'
                WHEN n_points < 50 THEN '10-49' WHEN n_points < 100 THEN '50-99' WHEN n_points < 500 THEN '100-499'
                ELSE '500+' END AS bucket
    FROM indexed
)
SELECT k.bucket, coalesce(c.n, 0)::BIGINT AS n_trips
FROM (VALUES ('invalid'), ('0'), ('1-9'), ('10-49'), ('50-99'), ('100-499'), ('500+')) AS k(bucket)
LEFT JOIN (SELECT bucket, count(*) AS n FROM b GROUP BY bucket) c USING (bucket)
"""

CALL_TYPE_MIX_SQL = f"""
WITH {_LATEST.strip()},
{PARSED_TRIPS_CTE.replace('FROM trips', 'FROM latest')}
SELECT upper(trim(call_type)) AS call_type, day_type, count(*)::BIGINT AS n_trips,
       coalesce(sum(CASE WHEN status = 'ok' THEN n_points END), 0)::BIGINT AS n_points
FROM indexed GROUP BY 1, 2
"""

_NORMALIZED = r"""
normalized AS (
    SELECT seq_id AS trip_id, regexp_split_to_array(regexp_replace(sentence, '^\s+|\s+$', '', 'g'), '\s+') AS tokens
    FROM cell_sentences
    WHERE sentence IS NOT NULL AND regexp_replace(sentence, '^\s+|\s+$', '', 'g') <> ''
)
"""

SPLIT_SIZES_SQL = f"""
WITH {_NORMALIZED.strip()},
ranked AS (
    SELECT trip_id, row_number() OVER (ORDER BY {duckdb_hash_sql("'42'", "'split'", 'trip_id')}, trip_id) AS rk,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT trip_id FROM normalized)
),
cuts AS (SELECT trip_id, rk, ceil(n / 20.0) AS holdout, ceil(ceil(n / 20.0) / 5.0) AS test FROM ranked),
s AS (SELECT CASE WHEN rk <= test THEN 'test' WHEN rk <= holdout THEN 'eval' ELSE 'train' END AS split FROM cuts)
SELECT k.split, coalesce(c.n, 0)::BIGINT AS n_trips
FROM (VALUES ('train'), ('eval'), ('test')) AS k(split)
LEFT JOIN (SELECT split, count(*) AS n FROM s GROUP BY split) c USING (split)
"""

SENTENCE_VOCABULARY_SQL = f"""
WITH {_NORMALIZED.strip()},
occ AS (SELECT unnest(tokens) AS token FROM normalized),
freq AS (SELECT token, count(*)::BIGINT AS n FROM occ GROUP BY token),
reserved AS (SELECT * FROM (VALUES ('[PAD]', 0), ('[UNK]', 1), ('[CLS]', 2), ('[SEP]', 3), ('[MASK]', 4)) AS r(token, token_id))
SELECT r.token, r.token_id::INTEGER AS token_id, coalesce(f.n, 0)::BIGINT AS n FROM reserved r LEFT JOIN freq f USING (token)
UNION ALL
SELECT token, (4 + row_number() OVER (ORDER BY n DESC, token::BLOB))::INTEGER AS token_id, n
FROM freq WHERE token NOT IN (SELECT token FROM reserved)
"""

LATE_PING_SHARE_SQL = """
WITH first_copy AS (
    SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*)::BIGINT AS n_msgs,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 60000000)::BIGINT AS n_late,
       count(*) FILTER (WHERE event_ts > received_at)::BIGINT AS n_ahead,
       (count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 60000000))::DOUBLE / count(*) AS late_share
FROM first_copy GROUP BY 1
"""

OOV_RATE_SQL = f"""
WITH {_NORMALIZED.strip()},
ranked AS (
    SELECT trip_id, row_number() OVER (ORDER BY {duckdb_hash_sql("'42'", "'split'", 'trip_id')}, trip_id) AS rk,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT trip_id FROM normalized)
),
splits AS (
    SELECT trip_id, CASE WHEN rk <= ceil(ceil(n / 20.0) / 5.0) THEN 'test' WHEN rk <= ceil(n / 20.0) THEN 'eval' ELSE 'train' END AS split
    FROM ranked
),
occ AS (SELECT s.split, unnest(t.tokens) AS token FROM normalized t JOIN splits s USING (trip_id)),
known AS (SELECT DISTINCT token FROM occ WHERE split = 'train'),
held AS (
    SELECT split, count(*) AS n_tokens, count(*) FILTER (WHERE token NOT IN (SELECT token FROM known)) AS n_unknown
    FROM occ WHERE split IN ('eval', 'test') GROUP BY split
)
SELECT k.split, coalesce(h.n_tokens, 0)::BIGINT AS n_tokens, coalesce(h.n_unknown, 0)::BIGINT AS n_unknown,
       CASE WHEN coalesce(h.n_tokens, 0) > 0 THEN h.n_unknown::DOUBLE / h.n_tokens END AS rate
FROM (VALUES ('eval'), ('test')) AS k(split) LEFT JOIN held h USING (split)
"""

_LATEST_INDEXED = f"""{_LATEST.strip()},
{PARSED_TRIPS_CTE.replace('FROM trips', 'FROM latest')}"""

_RUNS = """
rows AS (SELECT row_number() OVER () AS rid, cells FROM indexed WHERE len(cells) > 0),
visits AS (SELECT rid, unnest(cells) AS cell, unnest(generate_series(1, len(cells))) AS pos, len(cells) AS n FROM rows),
marked AS (SELECT rid, pos, n, cell, lag(cell) OVER (PARTITION BY rid ORDER BY pos) AS prev FROM visits),
starts AS (
    SELECT rid, pos, cell, coalesce(lead(pos) OVER (PARTITION BY rid ORDER BY pos), n + 1) - pos AS m
    FROM marked WHERE prev IS NULL OR prev <> cell
)
"""

CELL_TRANSITIONS_SQL = f"""
WITH {PARSED_TRIPS_CTE}, {_RUNS.strip()},
moves AS (SELECT cell AS from_cell, lead(cell) OVER (PARTITION BY rid ORDER BY pos) AS to_cell FROM starts)
SELECT from_cell, to_cell, count(*)::BIGINT AS n FROM moves WHERE to_cell IS NOT NULL GROUP BY 1, 2
"""

CELL_DWELL_TIME_SQL = f"""
WITH {_LATEST_INDEXED}, {_RUNS.strip()}
SELECT cell, count(*)::BIGINT AS n_runs, sum(15 * (m - 1))::BIGINT AS dwell_s, max(m)::INTEGER AS max_run
FROM starts GROUP BY cell
"""

CELL_TRIP_COUNTS_SQL = f"""
WITH {_LATEST_INDEXED},
visits AS (SELECT trip_id, taxi_id, unnest(cells) AS cell FROM indexed WHERE status = 'ok')
SELECT cell, count(DISTINCT trip_id)::BIGINT AS n_trips, count(DISTINCT taxi_id)::BIGINT AS n_taxis, count(*)::BIGINT AS n_points
FROM visits GROUP BY cell
"""

TRIP_BOUNDING_BOXES_SQL = f"""
WITH {_LATEST_INDEXED}
SELECT trip_id,
       list_min(list_transform(_v, lambda x: x[1])) AS min_lon, list_max(list_transform(_v, lambda x: x[1])) AS max_lon,
       list_min(list_transform(_v, lambda x: x[2])) AS min_lat, list_max(list_transform(_v, lambda x: x[2])) AS max_lat,
       cells[1] AS first_cell, cells[len(cells)] AS last_cell
FROM indexed WHERE status = 'ok' AND n_points > 0
"""

ORIGIN_DESTINATION_SQL = f"""
WITH {_LATEST_INDEXED}
SELECT cells[1] AS origin, cells[len(cells)] AS destination,
       CAST(floor(epoch_us(start_ts) / 3600000000) % 24 AS INTEGER) AS hour, count(*)::BIGINT AS n_trips
FROM indexed WHERE status = 'ok' AND n_points > 0 GROUP BY 1, 2, 3
"""

TRIPS_PER_TAXI_DAY_SQL = f"""
WITH {_LATEST_INDEXED},
d AS (SELECT *, CAST(to_timestamp(floor(epoch_us(start_ts) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day FROM indexed),
base AS (
    SELECT taxi_id, day, count(*)::BIGINT AS n_trips,
           coalesce(sum(CASE WHEN status = 'ok' THEN n_points END), 0)::BIGINT AS n_points
    FROM d GROUP BY 1, 2
),
c AS (
    SELECT taxi_id, day, count(DISTINCT cell)::BIGINT AS n_cells
    FROM (SELECT taxi_id, day, unnest(cells) AS cell FROM d WHERE status = 'ok') GROUP BY 1, 2
)
SELECT b.taxi_id, b.day, trim(t.operator) AS operator, b.n_trips, b.n_points, coalesce(c.n_cells, 0)::BIGINT AS n_cells
FROM base b LEFT JOIN c USING (taxi_id, day) LEFT JOIN taxis t ON t.taxi_id = b.taxi_id
"""

_SPLITS = f"""
_ranked AS (
    SELECT trip_id, row_number() OVER (ORDER BY {duckdb_hash_sql("'42'", "'split'", 'trip_id')}, trip_id) AS rk,
           count(*) OVER () AS cnt
    FROM (SELECT DISTINCT trip_id FROM normalized)
),
splits AS (
    SELECT trip_id, CASE WHEN rk <= ceil(ceil(cnt / 20.0) / 5.0) THEN 'test' WHEN rk <= ceil(cnt / 20.0) THEN 'eval' ELSE 'train' END AS split
    FROM _ranked
)
"""

_VOCAB = """
_occ AS (SELECT unnest(tokens) AS token FROM normalized),
_freq AS (SELECT token, count(*)::BIGINT AS n FROM _occ GROUP BY token),
_reserved AS (SELECT * FROM (VALUES ('[PAD]', 0), ('[UNK]', 1), ('[CLS]', 2), ('[SEP]', 3), ('[MASK]', 4)) AS r(token, token_id)),
vocab AS (
    SELECT token, token_id FROM _reserved
    UNION ALL
    SELECT token, 4 + row_number() OVER (ORDER BY n DESC, token::BLOB) AS token_id FROM _freq WHERE token NOT IN (SELECT token FROM _reserved)
)
"""

_MASKS = f"""
_test AS (SELECT n.trip_id, n.tokens[1:500] AS t FROM normalized n JOIN splits s USING (trip_id) WHERE s.split = 'test'),
_pos AS (SELECT trip_id, t, CAST({duckdb_hash_sql("'0'", "'mask'", 'trip_id')} % len(t) AS INTEGER) AS mask_pos FROM _test),
masks AS (
    SELECT trip_id, list_transform(t, lambda x, i: CASE WHEN i - 1 = mask_pos THEN '[MASK]' ELSE x END) AS masked, mask_pos,
           t[mask_pos + 1] AS label, CASE WHEN mask_pos > 0 THEN t[mask_pos] END AS left_token,
           CASE WHEN mask_pos + 1 < len(t) THEN t[mask_pos + 2] END AS right_token
    FROM _pos
)
"""

_MODEL = """
_train AS (SELECT n.trip_id, n.tokens[1:128] AS t FROM normalized n JOIN splits s USING (trip_id) WHERE s.split = 'train'),
_tp AS (SELECT trip_id, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS p FROM _train),
_ids AS (SELECT _tp.trip_id, _tp.p, coalesce(v.token_id, 1) AS id FROM _tp LEFT JOIN vocab v ON v.token = _tp.tok),
_ctx AS (
    SELECT id, coalesce(lag(id) OVER w, 2) AS l, coalesce(lead(id) OVER w, 3) AS r
    FROM _ids WINDOW w AS (PARTITION BY trip_id ORDER BY p)
),
model AS (
    SELECT 0 AS level, l, 1 AS dl, r, 1 AS dr, id AS token_id, count(*) AS n FROM _ctx GROUP BY l, r, id
    UNION ALL SELECT 1, l, 1, -1, -1, id, count(*) FROM _ctx GROUP BY l, id
    UNION ALL SELECT 2, -1, -1, r, 1, id, count(*) FROM _ctx GROUP BY r, id
    UNION ALL SELECT 3, -1, -1, -1, -1, id, count(*) FROM _ctx GROUP BY id
)
"""

NORMALIZE_SENTENCES_SQL = f"""
WITH {_NORMALIZED.strip()}
SELECT trip_id, tokens FROM normalized
"""

SPLIT_TRIPS_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}
SELECT trip_id, split FROM splits
"""

MASK_ONE_CELL_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_MASKS.strip()}
SELECT trip_id, masked, mask_pos, label FROM masks
"""

TRIVIAL_MASK_RATE_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_MASKS.strip()}
SELECT count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE label = left_token OR label = right_token)::BIGINT AS n_trivial,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label = left_token OR label = right_token))::DOUBLE / count(*) END AS share
FROM masks
"""

FIT_CONTEXT_MODEL_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_VOCAB.strip()}, {_MODEL.strip()}
SELECT level::INTEGER AS level, l::INTEGER AS l, dl::INTEGER AS dl, r::INTEGER AS r, dr::INTEGER AS dr,
       token_id::INTEGER AS token_id, n::BIGINT AS n
FROM model
"""

MODEL_SUMMARY_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_VOCAB.strip()}, {_MODEL.strip()}
SELECT level::INTEGER AS level, count(DISTINCT (l, dl, r, dr))::BIGINT AS n_contexts, count(*)::BIGINT AS n_entries,
       sum(n)::BIGINT AS n_observations
FROM model GROUP BY level
"""

EVALUATION_METRICS_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_VOCAB.strip()}, {_MODEL.strip()}, {_MASKS.strip()},
enc AS (
    SELECT m.trip_id, coalesce(vl.token_id, 1) AS label_id,
           CASE WHEN m.left_token IS NULL THEN 2 ELSE coalesce(va.token_id, 1) END AS l,
           CASE WHEN m.right_token IS NULL THEN 3 ELSE coalesce(vb.token_id, 1) END AS r
    FROM masks m
    LEFT JOIN vocab vl ON vl.token = m.label
    LEFT JOIN vocab va ON va.token = m.left_token
    LEFT JOIN vocab vb ON vb.token = m.right_token
),
b0 AS (SELECT l, r, first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 0 GROUP BY l, r),
b1 AS (SELECT l, first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 1 GROUP BY l),
b2 AS (SELECT r, first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 2 GROUP BY r),
b3 AS (SELECT first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 3),
pairs AS (
    SELECT e.label_id, coalesce(b0.t, b1.t, b2.t, (SELECT t FROM b3)) AS predicted_id
    FROM enc e LEFT JOIN b0 USING (l, r) LEFT JOIN b1 USING (l) LEFT JOIN b2 USING (r)
),
classes AS (
    SELECT c AS class_id,
           (SELECT count(*) FROM pairs WHERE label_id = c) AS support,
           (SELECT count(*) FROM pairs WHERE predicted_id = c) AS predicted,
           (SELECT count(*) FROM pairs WHERE label_id = c AND predicted_id = c) AS tp
    FROM (SELECT label_id AS c FROM pairs UNION SELECT predicted_id FROM pairs WHERE predicted_id IS NOT NULL)
)
SELECT sum(support)::BIGINT AS n_test,
       sum(tp)::DOUBLE / sum(support) AS accuracy,
       sum(support * CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0 END) / sum(support) AS weighted_precision,
       sum(tp)::DOUBLE / sum(support) AS weighted_recall,
       sum(support * 2.0 * tp / (support + predicted)) / sum(support) AS weighted_f1
FROM classes
"""

CLASS_COUNTS_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_VOCAB.strip()}, {_MODEL.strip()}, {_MASKS.strip()},
enc AS (
    SELECT m.trip_id, coalesce(vl.token_id, 1) AS label_id,
           CASE WHEN m.left_token IS NULL THEN 2 ELSE coalesce(va.token_id, 1) END AS l,
           CASE WHEN m.right_token IS NULL THEN 3 ELSE coalesce(vb.token_id, 1) END AS r
    FROM masks m
    LEFT JOIN vocab vl ON vl.token = m.label
    LEFT JOIN vocab va ON va.token = m.left_token
    LEFT JOIN vocab vb ON vb.token = m.right_token
),
b0 AS (SELECT l, r, first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 0 GROUP BY l, r),
b1 AS (SELECT l, first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 1 GROUP BY l),
b2 AS (SELECT r, first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 2 GROUP BY r),
b3 AS (SELECT first(token_id ORDER BY n DESC, token_id) AS t FROM model WHERE level = 3),
pairs AS (
    SELECT e.label_id, coalesce(b0.t, b1.t, b2.t, (SELECT t FROM b3)) AS predicted_id
    FROM enc e LEFT JOIN b0 USING (l, r) LEFT JOIN b1 USING (l) LEFT JOIN b2 USING (r)
),
classes AS (
    SELECT c AS class_id,
           (SELECT count(*) FROM pairs WHERE label_id = c) AS support,
           (SELECT count(*) FROM pairs WHERE predicted_id = c) AS predicted,
           (SELECT count(*) FROM pairs WHERE label_id = c AND predicted_id = c) AS tp
    FROM (SELECT label_id AS c FROM pairs UNION SELECT predicted_id FROM pairs WHERE predicted_id IS NOT NULL)
)
SELECT class_id::INTEGER AS class_id, support::BIGINT AS support, predicted::BIGINT AS predicted, tp::BIGINT AS tp FROM classes
"""

COPY_NEIGHBOUR_BASELINE_SQL = f"""
WITH {_NORMALIZED.strip()}, {_SPLITS.strip()}, {_MASKS.strip()}
SELECT count(*)::BIGINT AS n_test,
       (count(*) FILTER (WHERE coalesce(left_token, right_token) = label))::DOUBLE / count(*) AS accuracy,
       (count(*) FILTER (WHERE label = left_token OR label = right_token))::DOUBLE / count(*) AS same_as_neighbour
FROM masks
"""

_ARCHIVE_MODEL = f"""
{_LATEST.strip()},
{PARSED_TRIPS_CTE.strip().replace('FROM trips', 'FROM latest')},
visits AS (
    SELECT CASE WHEN i = 1 THEN '[CLS]' ELSE cells[i - 1] END AS l, cells[i] AS token, coalesce(cells[i + 1], '[SEP]') AS r
    FROM (SELECT cells, unnest(range(1, len(cells) + 1)) AS i FROM indexed WHERE len(cells) > 0)
)
"""

REFRESH_MODEL_JOB_SQL = f"""
WITH {_ARCHIVE_MODEL.strip()},
keyed AS (
    SELECT 0 AS level, l, r, token FROM visits UNION ALL SELECT 1, l, '', token FROM visits
    UNION ALL SELECT 2, '', r, token FROM visits UNION ALL SELECT 3, '', '', token FROM visits
)
SELECT level::INTEGER AS level, l AS "left", r AS "right", token, count(*)::BIGINT AS n FROM keyed GROUP BY ALL
"""

MODEL_DRIFT_REPORT_SQL = f"""
WITH {_ARCHIVE_MODEL.strip()},
ids AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token::BLOB) AS id FROM visits GROUP BY token),
b0 AS (SELECT l, r, first(token ORDER BY n DESC, id) AS t FROM (SELECT l, r, token, count(*) AS n FROM visits GROUP BY ALL) JOIN ids USING (token) GROUP BY l, r),
b1 AS (SELECT l, first(token ORDER BY n DESC, id) AS t FROM (SELECT l, token, count(*) AS n FROM visits GROUP BY ALL) JOIN ids USING (token) GROUP BY l),
b2 AS (SELECT r, first(token ORDER BY n DESC, id) AS t FROM (SELECT r, token, count(*) AS n FROM visits GROUP BY ALL) JOIN ids USING (token) GROUP BY r),
messages AS (SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1),
fixes AS (
    SELECT trip_id, seq, event_ts, ({_cells_sql('[[lon, lat]]')})[1] AS cell FROM messages
    WHERE trip_id IS NOT NULL AND seq IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND abs(lon) <= 180 AND abs(lat) <= 90
    QUALIFY row_number() OVER (PARTITION BY trip_id, seq ORDER BY msg_id) = 1
),
scored AS (
    SELECT f.event_ts, f.cell, i.id IS NULL AS unknown, p.cell IS NOT NULL AND q.cell IS NOT NULL AS has_both,
           coalesce(b0.t, b1.t, b2.t, (SELECT token FROM ids WHERE id = 1)) AS guess
    FROM fixes f LEFT JOIN fixes p ON p.trip_id = f.trip_id AND p.seq = f.seq - 1 LEFT JOIN fixes q ON q.trip_id = f.trip_id AND q.seq = f.seq + 1
    LEFT JOIN ids i ON i.token = f.cell
    LEFT JOIN b0 ON b0.l = p.cell AND b0.r = q.cell LEFT JOIN b1 ON b1.l = p.cell LEFT JOIN b2 ON b2.r = q.cell
)
SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_fixes, (count(*) FILTER (WHERE unknown))::DOUBLE / count(*) AS unknown_share,
       (count(*) FILTER (WHERE has_both))::BIGINT AS n_scored,
       CASE WHEN count(*) FILTER (WHERE has_both) > 0 THEN (count(*) FILTER (WHERE has_both AND guess = cell))::DOUBLE / count(*) FILTER (WHERE has_both) END AS accuracy
FROM scored GROUP BY day
"""

_PARITY_CELLS = ", ".join(f"struct_pack(res := {r}, cell := ({_cells_sql('[[lon, lat]]', r).replace(_E, repr(Grid(r).edge_m)).replace(_KY, repr(_G.cos_lat0 * Grid(r).edge_m))})[1])" for r in (7, 8, 9, 10))

GRID_CELL_PARITY_SQL = f"""
WITH valid AS (
    SELECT lon, lat, lower(cell_id) AS other FROM indexed_points
    WHERE cell_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND abs(lon) <= 180 AND abs(lat) <= 90
),
indexed AS (SELECT other, unnest([{_PARITY_CELLS}], recursive := true) FROM valid),
met AS (SELECT res, cell, other, count(*)::DOUBLE AS n FROM indexed GROUP BY ALL),
here AS (SELECT res, count(*) AS n_cells, sum(n * (n - 1) / 2) AS pairs FROM (SELECT res, cell, sum(n) AS n FROM met GROUP BY ALL) GROUP BY res),
there AS (SELECT res, count(*) AS n_other_cells, sum(n * (n - 1) / 2) AS pairs FROM (SELECT res, other, sum(n) AS n FROM met GROUP BY ALL) GROUP BY res),
both_ AS (SELECT res, sum(n) AS n, sum(n * (n - 1) / 2) AS pairs FROM met GROUP BY res)
SELECT res::INTEGER AS res, b.n::BIGINT AS n_points, n_cells::BIGINT AS n_cells, n_other_cells::BIGINT AS n_other_cells,
       b.pairs / h.pairs AS together_here, b.pairs / t.pairs AS together_there,
       (b.pairs - h.pairs * t.pairs / (b.n * (b.n - 1) / 2)) / ((h.pairs + t.pairs) / 2 - h.pairs * t.pairs / (b.n * (b.n - 1) / 2)) AS adjusted_rand
FROM both_ b JOIN here h USING (res) JOIN there t USING (res)
"""

ALL = {
    "cell_frequencies": CELL_FREQUENCIES_SQL,
    "corpus_stats": CORPUS_STATS_SQL,
    "length_stats": LENGTH_STATS_SQL,
    "build_vocabulary": BUILD_VOCABULARY_SQL,
    "top_cells": TOP_CELLS_SQL,
    "polyline_status_report": POLYLINE_STATUS_REPORT_SQL,
    "length_histogram": LENGTH_HISTOGRAM_SQL,
    "call_type_mix": CALL_TYPE_MIX_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "sentence_vocabulary": SENTENCE_VOCABULARY_SQL,
    "oov_rate": OOV_RATE_SQL,
    "cell_transitions": CELL_TRANSITIONS_SQL,
    "cell_dwell_time": CELL_DWELL_TIME_SQL,
    "cell_trip_counts": CELL_TRIP_COUNTS_SQL,
    "trip_bounding_boxes": TRIP_BOUNDING_BOXES_SQL,
    "origin_destination": ORIGIN_DESTINATION_SQL,
    "trips_per_taxi_day": TRIPS_PER_TAXI_DAY_SQL,
    "normalize_sentences": NORMALIZE_SENTENCES_SQL,
    "split_trips": SPLIT_TRIPS_SQL,
    "mask_one_cell": MASK_ONE_CELL_SQL,
    "trivial_mask_rate": TRIVIAL_MASK_RATE_SQL,
    "fit_context_model": FIT_CONTEXT_MODEL_SQL,
    "model_summary": MODEL_SUMMARY_SQL,
    "evaluation_metrics": EVALUATION_METRICS_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "copy_neighbour_baseline": COPY_NEIGHBOUR_BASELINE_SQL,
    "grid_cell_parity": GRID_CELL_PARITY_SQL,
    "refresh_model_job": REFRESH_MODEL_JOB_SQL,
}
