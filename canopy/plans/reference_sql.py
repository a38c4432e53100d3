"""Reference SQL for the batch jobs, written independently of the Spark code.

Each constant is one statement over the Parquet tables registered as views
under their own names (``examples``, ``tree_nodes``, ...). They state what a
job returns in plain SQL, with the same defaults as the job, so a second engine
can check the Spark results row for row. Arithmetic is written in the same
order as the jobs so that doubles agree to the last bit where they can.
"""

from __future__ import annotations

# Latest version per (dataset, row_key), dataset widths, status, and the clean rows.
_CURATED = """
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, row_key ORDER BY observed_at DESC, example_id DESC) AS rn
        FROM examples)
    WHERE rn = 1
),
widths AS (
    SELECT dataset, w AS width FROM (
        SELECT dataset, len(features) AS w,
               row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, len(features)) AS rn
        FROM kept WHERE features IS NOT NULL GROUP BY dataset, len(features))
    WHERE rn = 1
),
curated AS (
    SELECT k.*, CAST(len(k.features) AS INTEGER) AS n_features,
           CASE WHEN k.label IS NULL THEN 'null_label'
                WHEN k.features IS NULL THEN 'null_features'
                WHEN w.width IS NULL OR len(k.features) <> w.width THEN 'bad_width'
                WHEN list_bool_or(list_transform(k.features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_value'
                ELSE 'clean' END AS status
    FROM kept k LEFT JOIN widths w USING (dataset)
),
clean AS (
    SELECT dataset, row_key, features, CAST(label AS INTEGER) AS label, observed_at FROM curated WHERE status = 'clean'
),
long AS (
    SELECT dataset, row_key, label, CAST(f AS INTEGER) AS feature, CAST(features[f + 1] AS DOUBLE) AS value
    FROM (SELECT dataset, row_key, label, features, unnest(range(0, len(features))) AS f FROM clean)
),
root AS (
    SELECT dataset, CAST(sum(c) AS BIGINT) AS n, CAST(sum(c * c) AS BIGINT) AS s2
    FROM (SELECT dataset, label, count(*) AS c FROM clean GROUP BY dataset, label) GROUP BY dataset
)"""

# Gini gain of a split from side counts and sums of squared class counts, and the quotient that ranks splits, digit by digit.
_OVER = "(CAST(s_left AS HUGEINT) * n_right + CAST(s_right AS HUGEINT) * n_left)"
_UNDER = "(CAST(n_left AS HUGEINT) * n_right)"
_GAIN = f"CAST({_OVER} * n - CAST(s2 AS HUGEINT) * {_UNDER} AS DOUBLE) / (CAST({_UNDER} AS DOUBLE) * n * n)"
_REST = [f"({_OVER} % {_UNDER})"]
for _ in range(3):
    _REST.append(f"({_REST[-1]} * 100000000000000 % {_UNDER})")
_RANK = f"[{_OVER} // {_UNDER}, {', '.join(f'{rest} * 100000000000000 // {_UNDER}' for rest in _REST)}]"


def _hash(parts: str) -> str:
    """The 60-bit keyed hash: first 15 hex digits of md5 of the ':'-joined parts."""
    return f"CAST(('0x' || substr(md5({parts}), 1, 15)) AS BIGINT)"


def _utc_day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


CURATE_EXAMPLES_SQL = f"""WITH {_CURATED}
SELECT dataset, row_key, example_id, status, CAST(label AS INTEGER) AS label, n_features FROM curated"""

VALIDATE_EXAMPLES_SQL = """WITH r AS (SELECT DISTINCT ON (example_id) * FROM examples),
agg AS (
    SELECT dataset, count(*) AS n_rows,
           CAST(min(len(features)) AS INTEGER) AS min_width, CAST(max(len(features)) AS INTEGER) AS max_width,
           count(*) FILTER (WHERE features IS NULL) AS n_null_features,
           count(*) FILTER (WHERE label IS NULL) AS n_null_label,
           count(*) FILTER (WHERE features IS NOT NULL
                            AND list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))) AS n_bad_value
    FROM r GROUP BY dataset)
SELECT *, coalesce(n_rows > 0 AND min_width = max_width AND min_width >= 1
                   AND n_null_features = 0 AND n_null_label = 0 AND n_bad_value = 0, false) AS fit_ok
FROM agg"""

TABLE_PROFILE_SQL = f"""WITH {_CURATED}
SELECT dataset, count(*) AS n_rows, CAST(max(len(features)) AS INTEGER) AS n_features,
       CAST(count(DISTINCT label) AS INTEGER) AS n_classes
FROM clean GROUP BY dataset"""

FEATURE_PROFILE_SQL = f"""WITH {_CURATED}
SELECT dataset, feature, count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       count(DISTINCT value) AS n_distinct
FROM long GROUP BY dataset, feature"""

ENCODE_LABELS_SQL = f"""WITH {_CURATED}
SELECT dataset, label, CAST(row_number() OVER (PARTITION BY dataset ORDER BY label) - 1 AS INTEGER) AS code,
       count(*) AS n_rows
FROM clean GROUP BY dataset, label"""

_CLASS_STATS = f"""WITH {_CURATED},
counts AS (SELECT dataset, label, count(*) AS c FROM clean GROUP BY dataset, label),
stats AS (
    SELECT dataset, label, c,
           CAST(sum(c) OVER (PARTITION BY dataset) AS BIGINT) AS n,
           CAST(sum(c * c) OVER (PARTITION BY dataset) AS BIGINT) AS s2,
           CAST(count(*) OVER (PARTITION BY dataset) AS INTEGER) AS n_classes,
           row_number() OVER (PARTITION BY dataset ORDER BY c DESC, label) AS rn
    FROM counts)"""

GINI_IMPURITY_SQL = f"""{_CLASS_STATS}
SELECT dataset, n, 1.0 - CAST(s2 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS gini FROM stats WHERE rn = 1"""

MAJORITY_LABEL_SQL = f"""{_CLASS_STATS}
SELECT dataset, label, c AS n_label, n FROM stats WHERE rn = 1"""

NODE_STATS_SQL = f"""{_CLASS_STATS}
SELECT dataset, n AS sample_count, 1.0 - CAST(s2 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS gini,
       label, n_classes, (n_classes = 1 OR n < 2 * 2) AS is_leaf
FROM stats WHERE rn = 1"""

CLASS_DISTRIBUTION_DAILY_SQL = f"""WITH {_CURATED},
counts AS (SELECT dataset, {_utc_day('observed_at')} AS day, label, count(*) AS n FROM clean GROUP BY ALL),
days AS (SELECT dataset, day, CAST(sum(n) AS BIGINT) AS day_n, CAST(sum(n * n) AS BIGINT) AS s2 FROM counts GROUP BY dataset, day)
SELECT c.dataset, c.day, c.label, c.n, CAST(c.n AS DOUBLE) / CAST(d.day_n AS DOUBLE) AS share,
       1.0 - CAST(d.s2 AS DOUBLE) / (CAST(d.day_n AS DOUBLE) * CAST(d.day_n AS DOUBLE)) AS day_gini
FROM counts c JOIN days d USING (dataset, day)"""

_RANKED = """ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY h, row_key) - 1 AS rk, count(*) OVER (PARTITION BY dataset) AS n
    FROM (SELECT *, {h} AS h FROM clean))"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_CURATED},
{_RANKED.format(h=_hash("'split:42:' || row_key"))}
SELECT dataset, row_key, rk < floor(CAST(n AS DOUBLE) * 0.2::DOUBLE) AS is_test FROM ranked"""

CAP_ROWS_SQL = f"""WITH {_CURATED},
{_RANKED.format(h=_hash("'cap:42:' || row_key"))}
SELECT dataset, row_key, label FROM ranked WHERE rk < 1000"""

BOOTSTRAP_SAMPLE_SQL = f"""WITH {_CURATED},
{_RANKED.format(h=_hash("'index:42:' || row_key"))},
sizes AS (SELECT DISTINCT dataset, n FROM ranked),
draws AS (
    SELECT dataset, CAST(t AS INTEGER) AS tree_id, {_hash("'boot:42:' || t || ':' || j")} % n AS rk
    FROM sizes, range(10) tt(t), LATERAL (SELECT unnest(range(n)) AS j)),
weights AS (SELECT dataset, tree_id, rk, count(*) AS weight FROM draws GROUP BY ALL)
SELECT w.dataset, w.tree_id, r.row_key, w.weight FROM weights w JOIN ranked r USING (dataset, rk)"""

_EDGES = """mm AS (
    SELECT dataset, feature, min(value) AS m, max(value) - min(value) AS r0 FROM long GROUP BY dataset, feature),
edges AS (
    SELECT dataset, feature, CAST(b AS INTEGER) AS bin,
           m + (CASE WHEN r0 < 1e-12 THEN 0.001::DOUBLE ELSE r0 END) / CAST(32 AS DOUBLE) * CAST(b + 1 AS DOUBLE) AS upper_edge
    FROM mm, range(32) t(b)),
edge_lists AS (SELECT dataset, feature, list(upper_edge ORDER BY bin) AS e FROM edges GROUP BY dataset, feature),
binned AS (
    SELECT l.dataset, l.row_key, l.label, l.feature,
           CAST(least(len(list_filter(x.e, lambda v: v < l.value)), 31) AS INTEGER) AS bin
    FROM long l JOIN edge_lists x USING (dataset, feature))"""

UNIFORM_BIN_EDGES_SQL = f"""WITH {_CURATED}, {_EDGES}
SELECT dataset, feature, bin, upper_edge FROM edges"""

ASSIGN_BINS_SQL = f"""WITH {_CURATED}, {_EDGES}
SELECT dataset, row_key, feature, bin FROM binned"""

CLASS_HISTOGRAM_SQL = f"""WITH {_CURATED}, {_EDGES}
SELECT dataset, feature, bin, label, count(*) AS n FROM binned GROUP BY ALL"""

_EXACT = f"""counts AS (SELECT dataset, feature, value, label, count(*) AS d FROM long GROUP BY ALL),
per_class AS (
    SELECT *, sum(d) OVER (PARTITION BY dataset, feature, label ORDER BY value ROWS UNBOUNDED PRECEDING) - d AS before,
           sum(d) OVER (PARTITION BY dataset, feature, label) AS tot
    FROM counts),
per_value AS (
    SELECT dataset, feature, value, sum(d) AS nv, sum(2 * before * d + d * d) AS dl, sum(tot * d) AS dx
    FROM per_class GROUP BY dataset, feature, value),
run AS (
    SELECT dataset, feature, value,
           lead(value) OVER (PARTITION BY dataset, feature ORDER BY value) AS next_value,
           CAST(sum(nv) OVER w AS BIGINT) AS nl, CAST(sum(dl) OVER w AS BIGINT) AS sl, CAST(sum(dx) OVER w AS BIGINT) AS xl
    FROM per_value WINDOW w AS (PARTITION BY dataset, feature ORDER BY value ROWS UNBOUNDED PRECEDING)),
sides AS (
    SELECT dataset, feature, (value + next_value) / 2.0::DOUBLE AS threshold, nl AS n_left, n - nl AS n_right,
           sl AS s_left, s2 - 2 * xl + sl AS s_right, n, s2
    FROM run JOIN root USING (dataset)
    WHERE nl >= 1 AND n - nl >= 1),
cands AS (SELECT dataset, feature, threshold, n_left, n_right, {_GAIN} AS gain, {_RANK} AS rank FROM sides)"""

EXACT_SPLIT_CANDIDATES_SQL = f"""WITH {_CURATED}, {_EXACT}
SELECT dataset, feature, threshold, n_left, n_right, gain FROM cands"""

BEST_SPLIT_PER_FEATURE_SQL = f"""WITH {_CURATED}, {_EXACT}
SELECT dataset, feature, threshold, n_left, n_right, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, feature ORDER BY rank DESC, threshold) AS rn FROM cands)
WHERE rn = 1"""

BEST_SPLIT_SQL = f"""WITH {_CURATED}, {_EXACT}
SELECT dataset, feature, threshold, n_left, n_right, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY rank DESC, feature, threshold) AS rn FROM cands)
WHERE rn = 1"""

# Candidates at every bin b of an edge table: left = rows whose bin <= b.
_BINNED_CANDS = f"""hist AS (SELECT dataset, feature, bin, label, count(*) AS c FROM binned GROUP BY ALL),
tot AS (SELECT dataset, feature, label, sum(c) AS t FROM hist GROUP BY ALL),
cum AS (
    SELECT e.dataset, e.feature, e.bin, h.label, sum(h.c) AS cl
    FROM edges e JOIN hist h ON h.dataset = e.dataset AND h.feature = e.feature AND h.bin <= e.bin
    GROUP BY ALL),
sides AS (
    SELECT c.dataset, c.feature, c.bin, CAST(sum(c.cl) AS BIGINT) AS n_left, CAST(sum(c.cl * c.cl) AS BIGINT) AS s_left,
           CAST(sum(c.cl * t.t) AS BIGINT) AS xl
    FROM cum c JOIN tot t USING (dataset, feature, label) GROUP BY ALL),
cands AS (
    SELECT dataset, feature, bin, e.upper_edge AS threshold, n_left, n_right, {_GAIN} AS gain, {_RANK} AS rank
    FROM (SELECT s.*, r.n, r.s2, r.n - s.n_left AS n_right, r.s2 - 2 * s.xl + s.s_left AS s_right
          FROM sides s JOIN root r USING (dataset)) q
    JOIN edges e USING (dataset, feature, bin)
    WHERE n_left >= 1 AND n_right >= 1)"""

HISTOGRAM_SPLIT_CANDIDATES_SQL = f"""WITH {_CURATED}, {_EDGES}, {_BINNED_CANDS}
SELECT dataset, feature, bin, threshold, n_left, n_right, gain FROM cands"""

BEST_HISTOGRAM_SPLIT_SQL = f"""WITH {_CURATED}, {_EDGES}, {_BINNED_CANDS}
SELECT dataset, feature, bin, threshold, n_left, n_right, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY rank DESC, feature, bin) AS rn FROM cands)
WHERE rn = 1"""

_QUANTILE_EDGES = """srt AS (
    SELECT dataset, feature, value, row_number() OVER (PARTITION BY dataset, feature ORDER BY value) - 1 AS r,
           count(*) OVER (PARTITION BY dataset, feature) AS n
    FROM long),
marks AS (
    SELECT dataset, feature, CAST(b AS INTEGER) AS bin,
           (CAST(b + 1 AS DOUBLE) / CAST(32 AS DOUBLE)) * CAST(n - 1 AS DOUBLE) AS h
    FROM (SELECT DISTINCT dataset, feature, n FROM srt), range(32) t(b)),
edges AS (
    SELECT m.dataset, m.feature, m.bin, lo.value + (m.h - floor(m.h)) * (hi.value - lo.value) AS upper_edge
    FROM marks m
    JOIN srt lo ON lo.dataset = m.dataset AND lo.feature = m.feature AND lo.r = CAST(floor(m.h) AS BIGINT)
    JOIN srt hi ON hi.dataset = m.dataset AND hi.feature = m.feature AND hi.r = CAST(ceil(m.h) AS BIGINT))"""

QUANTILE_BIN_EDGES_SQL = f"""WITH {_CURATED}, {_QUANTILE_EDGES}
SELECT dataset, feature, bin, upper_edge FROM edges"""

QUANTILE_BEST_SPLIT_SQL = f"""WITH {_CURATED}, {_QUANTILE_EDGES},
edge_lists AS (SELECT dataset, feature, list(upper_edge ORDER BY bin) AS e FROM edges GROUP BY dataset, feature),
binned AS (
    SELECT l.dataset, l.row_key, l.label, l.feature,
           CAST(least(len(list_filter(x.e, lambda v: v < l.value)), 31) AS INTEGER) AS bin
    FROM long l JOIN edge_lists x USING (dataset, feature)),
{_BINNED_CANDS}
SELECT dataset, feature, bin, threshold, n_left, n_right, gain FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY rank DESC, feature, bin) AS rn FROM cands WHERE bin <= 30)
WHERE rn = 1"""

# ---------------------------------------------------------------- model tables

MODEL_SUMMARY_SQL = """SELECT m.model_id, m.model_kind, CAST(coalesce(a.n_trees, 0) AS INTEGER) AS n_trees,
       coalesce(a.n_nodes, 0) AS n_nodes, coalesce(a.n_leaves, 0) AS n_leaves, CAST(a.max_depth AS INTEGER) AS max_depth
FROM models m LEFT JOIN (
    SELECT model_id, count(DISTINCT tree_id) AS n_trees, count(*) AS n_nodes, count(*) FILTER (WHERE is_leaf) AS n_leaves,
           max(depth) AS max_depth
    FROM tree_nodes GROUP BY model_id) a USING (model_id)"""

SPLIT_FEATURE_USAGE_SQL = """SELECT model_id, CAST(feature AS INTEGER) AS feature, count(*) AS n_splits,
       CAST(sum(sample_count) AS BIGINT) AS rows_split
FROM tree_nodes WHERE NOT is_leaf GROUP BY model_id, feature"""

EXPORT_SCORING_TABLE_SQL = """WITH sizes AS (SELECT model_id, tree_id, count(*) AS size FROM tree_nodes GROUP BY ALL),
offs AS (
    SELECT model_id, tree_id,
           CAST(coalesce(sum(size) OVER (PARTITION BY model_id ORDER BY tree_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS tree_offset
    FROM sizes)
SELECT n.model_id, CAST(n.tree_id AS INTEGER) AS tree_id, CAST(n.node_id AS INTEGER) AS node_id, o.tree_offset,
       o.tree_offset + n.node_id AS position, CAST(n.feature AS INTEGER) AS feature, n.threshold,
       CASE WHEN n.left_child < 0 THEN -1 ELSE o.tree_offset + n.left_child END AS "left",
       CASE WHEN n.right_child < 0 THEN -1 ELSE o.tree_offset + n.right_child END AS "right",
       CAST(n.label AS INTEGER) AS label
FROM tree_nodes n JOIN offs o USING (model_id, tree_id)"""

VALIDATE_MODEL_TABLE_SQL = """WITH nodes AS (SELECT DISTINCT * FROM tree_nodes),
per_model AS (
    SELECT model_id, count(*) AS n_nodes, count(DISTINCT tree_id) AS n_trees_found, min(tree_id) AS min_tree, max(tree_id) AS max_tree,
           count(*) FILTER (WHERE NOT coalesce((is_leaf = (feature = -1)) AND (NOT is_leaf OR (left_child = -1 AND right_child = -1))
                                               AND (is_leaf OR feature >= 0), false)) AS bad_rules,
           count(*) FILTER (WHERE node_id = 0 AND depth = 0) AS roots
    FROM nodes GROUP BY model_id),
dups AS (SELECT model_id, count(*) AS dup FROM (SELECT model_id, tree_id, node_id FROM nodes GROUP BY ALL HAVING count(*) > 1) GROUP BY model_id),
refs AS (
    SELECT model_id, tree_id, depth AS parent_depth, unnest([left_child, right_child]) AS node_id FROM nodes WHERE NOT is_leaf),
bad_refs AS (
    SELECT r.model_id, count(*) AS bad_refs FROM refs r
    LEFT JOIN nodes c ON c.model_id = r.model_id AND c.tree_id = r.tree_id AND c.node_id = r.node_id
    WHERE c.depth IS NULL OR c.depth <> r.parent_depth + 1 GROUP BY r.model_id),
ref_counts AS (SELECT model_id, tree_id, node_id, count(*) AS n_refs FROM refs GROUP BY ALL),
bad_parents AS (
    SELECT n.model_id, count(*) AS bad_parents FROM nodes n
    LEFT JOIN ref_counts rc USING (model_id, tree_id, node_id)
    WHERE (n.node_id = 0 AND coalesce(rc.n_refs, 0) <> 0) OR (n.node_id <> 0 AND coalesce(rc.n_refs, 0) <> 1)
    GROUP BY n.model_id)
SELECT m.model_id, CAST(coalesce(p.n_trees_found, 0) AS INTEGER) AS n_trees_found, coalesce(p.n_nodes, 0) AS n_nodes,
       coalesce(p.n_nodes > 0 AND p.n_trees_found = m.n_trees AND p.min_tree = 0 AND p.max_tree = m.n_trees - 1
                AND coalesce(d.dup, 0) = 0 AND p.bad_rules = 0 AND p.roots = p.n_trees_found
                AND coalesce(b.bad_refs, 0) = 0 AND coalesce(bp.bad_parents, 0) = 0, false) AS ok
FROM models m LEFT JOIN per_model p USING (model_id) LEFT JOIN dups d USING (model_id)
LEFT JOIN bad_refs b USING (model_id) LEFT JOIN bad_parents bp USING (model_id)"""

# ---------------------------------------------------------------- outcomes and scoring

_TRUTH = """truth AS (
    SELECT request_id, CAST(label AS INTEGER) AS label, labelled_at, source, outcome_id, CAST(n_outcomes AS INTEGER) AS n_outcomes FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, outcome_id DESC) AS rn,
               count(*) OVER (PARTITION BY request_id) AS n_outcomes
        FROM outcomes WHERE label IS NOT NULL AND request_id IN (SELECT request_id FROM score_requests))
    WHERE rn = 1)"""

MERGE_OUTCOMES_SQL = f"""WITH {_TRUTH}
SELECT request_id, label, labelled_at, source, outcome_id, n_outcomes FROM truth"""

# Every request walked through every tree of its model: the last step of each walk is a leaf or a bad read.
_WALK = """req AS (SELECT DISTINCT ON (request_id) request_id, model_id, row_key, requested_at, features FROM score_requests),
walk AS (
    SELECT r.request_id, n.model_id, n.tree_id, n.node_id, n.depth, n.feature, n.threshold, n.left_child, n.right_child,
           n.label, r.features
    FROM req r JOIN tree_nodes n ON n.model_id = r.model_id AND n.node_id = 0
    UNION ALL
    SELECT w.request_id, c.model_id, c.tree_id, c.node_id, c.depth, c.feature, c.threshold, c.left_child, c.right_child,
           c.label, w.features
    FROM walk w JOIN tree_nodes c ON c.model_id = w.model_id AND c.tree_id = w.tree_id
         AND c.node_id = CASE WHEN CAST(w.features[w.feature + 1] AS DOUBLE) <= w.threshold THEN w.left_child ELSE w.right_child END
    WHERE w.feature >= 0 AND w.features IS NOT NULL AND len(w.features) > w.feature),
ends AS (
    SELECT request_id, model_id, tree_id, node_id AS leaf_node, depth AS leaf_depth, label AS leaf_label, feature >= 0 AS bad
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id, tree_id ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1),
votes AS (
    SELECT request_id, leaf_label AS label, count(*) AS votes FROM ends GROUP BY request_id, leaf_label),
per_request AS (
    SELECT e.request_id, bool_or(e.bad) AS bad FROM ends e GROUP BY e.request_id),
winner AS (
    SELECT request_id, label, votes FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY votes DESC, label) AS rn FROM votes) WHERE rn = 1),
scores AS (
    SELECT r.request_id, r.model_id,
           CASE WHEN p.request_id IS NULL THEN 'unknown_model' WHEN p.bad THEN 'bad_row' ELSE 'ok' END AS status,
           CASE WHEN p.request_id IS NOT NULL AND NOT p.bad THEN CAST(w.label AS INTEGER) END AS prediction,
           CASE WHEN p.request_id IS NOT NULL AND NOT p.bad THEN CAST(w.votes AS INTEGER) END AS votes,
           r.row_key, r.requested_at
    FROM req r LEFT JOIN per_request p USING (request_id) LEFT JOIN winner w USING (request_id))"""


def _active(kind: str, dataset: str = "terrain_cover") -> str:
    return f"(SELECT model_id FROM models WHERE status = 'active' AND dataset = '{dataset}' AND model_kind = '{kind}')"


BATCH_SCORE_REQUESTS_SQL = f"""WITH RECURSIVE {_WALK}
SELECT request_id, model_id, prediction, status FROM scores"""

PREDICT_TREE_SQL = f"""WITH RECURSIVE {_WALK}
SELECT request_id, prediction, status = 'ok' AS ok FROM scores WHERE model_id IN {_active('tree')}"""

PREDICT_FOREST_SQL = f"""WITH RECURSIVE {_WALK}
SELECT request_id, prediction, votes, status = 'ok' AS ok FROM scores WHERE model_id IN {_active('forest')}"""

FOREST_VOTES_SQL = f"""WITH RECURSIVE {_WALK}
SELECT v.request_id, CAST(v.label AS INTEGER) AS label, CAST(v.votes AS INTEGER) AS votes
FROM votes v JOIN scores s USING (request_id)
WHERE s.status = 'ok' AND s.model_id IN {_active('forest')}"""

LEAF_ASSIGNMENT_SQL = f"""WITH RECURSIVE {_WALK}
SELECT request_id, CAST(tree_id AS INTEGER) AS tree_id, CAST(leaf_node AS INTEGER) AS leaf_node,
       CAST(leaf_depth AS INTEGER) AS leaf_depth, CAST(leaf_label AS INTEGER) AS leaf_label
FROM ends WHERE NOT bad AND model_id IN {_active('forest')}"""

UPSERT_PREDICTIONS_SQL = f"""WITH RECURSIVE {_WALK}
SELECT model_id, row_key, request_id, requested_at, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, row_key ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM scores WHERE status = 'ok' AND row_key IS NOT NULL)
WHERE rn = 1"""

ACCURACY_SQL = f"""WITH RECURSIVE {_WALK}, {_TRUTH},
agg AS (
    SELECT s.model_id, count(*) AS n, count(*) FILTER (WHERE s.prediction = t.label) AS n_correct
    FROM scores s JOIN truth t USING (request_id) WHERE s.status = 'ok' GROUP BY s.model_id)
SELECT m.model_id, coalesce(a.n, 0) AS n, coalesce(a.n_correct, 0) AS n_correct,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0::DOUBLE ELSE CAST(a.n_correct AS DOUBLE) / CAST(a.n AS DOUBLE) END AS accuracy
FROM models m LEFT JOIN agg a USING (model_id)"""

CONFUSION_MATRIX_SQL = f"""WITH RECURSIVE {_WALK}, {_TRUTH}
SELECT s.model_id, t.label, s.prediction, count(*) AS n
FROM scores s JOIN truth t USING (request_id) WHERE s.status = 'ok' GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"""WITH RECURSIVE {_WALK}, {_TRUTH},
pairs AS (SELECT s.model_id, t.label AS truth, s.prediction FROM scores s JOIN truth t USING (request_id) WHERE s.status = 'ok'),
classes AS (SELECT model_id, truth AS label FROM pairs UNION SELECT model_id, prediction FROM pairs),
counts AS (
    SELECT c.model_id, c.label, count(*) FILTER (WHERE p.truth = c.label) AS support,
           count(*) FILTER (WHERE p.prediction = c.label) AS n_predicted,
           count(*) FILTER (WHERE p.truth = c.label AND p.prediction = c.label) AS hits
    FROM classes c JOIN pairs p USING (model_id) GROUP BY ALL),
measures AS (
    SELECT model_id, label, support, n_predicted, coalesce(hits / nullif(n_predicted, 0), 0.0) AS precision,
           coalesce(hits / nullif(support, 0), 0.0) AS recall, 2 * hits / (support + n_predicted) AS f1
    FROM counts)
SELECT *, avg(f1) OVER (PARTITION BY model_id) AS macro_f1 FROM measures"""

ACCURACY_MONITOR_DAILY_SQL = f"""WITH RECURSIVE {_WALK}, {_TRUTH},
agg AS (
    SELECT s.model_id, {_utc_day('s.requested_at')} AS day, count(DISTINCT s.request_id) AS n_requests,
           count(*) FILTER (WHERE s.status <> 'ok') AS n_rejected,
           count(*) FILTER (WHERE s.status = 'ok' AND t.label IS NOT NULL) AS n_labelled,
           count(*) FILTER (WHERE s.status = 'ok' AND t.label IS NOT NULL AND s.prediction = t.label) AS n_correct
    FROM scores s LEFT JOIN truth t USING (request_id) GROUP BY ALL)
SELECT *, CASE WHEN n_labelled > 0 THEN CAST(n_correct AS DOUBLE) / CAST(n_labelled AS DOUBLE) END AS accuracy FROM agg"""

PER_TREE_ACCURACY_SQL = f"""WITH RECURSIVE {_WALK}, {_TRUTH}
SELECT CAST(e.tree_id AS INTEGER) AS tree_id, count(*) AS n, count(*) FILTER (WHERE e.leaf_label = t.label) AS n_correct,
       CAST(count(*) FILTER (WHERE e.leaf_label = t.label) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS accuracy
FROM ends e JOIN scores s USING (request_id) JOIN truth t USING (request_id)
WHERE s.status = 'ok' AND s.model_id IN {_active('forest')} GROUP BY e.tree_id"""

STATEMENTS = {
    "curate_examples": CURATE_EXAMPLES_SQL,
    "validate_examples": VALIDATE_EXAMPLES_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "feature_profile": FEATURE_PROFILE_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "gini_impurity": GINI_IMPURITY_SQL,
    "majority_label": MAJORITY_LABEL_SQL,
    "node_stats": NODE_STATS_SQL,
    "class_distribution_daily": CLASS_DISTRIBUTION_DAILY_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "cap_rows": CAP_ROWS_SQL,
    "bootstrap_sample": BOOTSTRAP_SAMPLE_SQL,
    "uniform_bin_edges": UNIFORM_BIN_EDGES_SQL,
    "assign_bins": ASSIGN_BINS_SQL,
    "class_histogram": CLASS_HISTOGRAM_SQL,
    "exact_split_candidates": EXACT_SPLIT_CANDIDATES_SQL,
    "best_split_per_feature": BEST_SPLIT_PER_FEATURE_SQL,
    "best_split": BEST_SPLIT_SQL,
    "histogram_split_candidates": HISTOGRAM_SPLIT_CANDIDATES_SQL,
    "best_histogram_split": BEST_HISTOGRAM_SPLIT_SQL,
    "quantile_bin_edges": QUANTILE_BIN_EDGES_SQL,
    "quantile_best_split": QUANTILE_BEST_SPLIT_SQL,
    "model_summary": MODEL_SUMMARY_SQL,
    "split_feature_usage": SPLIT_FEATURE_USAGE_SQL,
    "export_scoring_table": EXPORT_SCORING_TABLE_SQL,
    "validate_model_table": VALIDATE_MODEL_TABLE_SQL,
    "merge_outcomes": MERGE_OUTCOMES_SQL,
    "batch_score_requests": BATCH_SCORE_REQUESTS_SQL,
    "predict_tree": PREDICT_TREE_SQL,
    "predict_forest": PREDICT_FOREST_SQL,
    "forest_votes": FOREST_VOTES_SQL,
    "leaf_assignment": LEAF_ASSIGNMENT_SQL,
    "upsert_predictions": UPSERT_PREDICTIONS_SQL,
    "accuracy": ACCURACY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "accuracy_monitor_daily": ACCURACY_MONITOR_DAILY_SQL,
    "per_tree_accuracy": PER_TREE_ACCURACY_SQL,
}

# ---------------------------------------------------------------- CSV lines

_NUMBER = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)"

_CSV_DATA = f"""l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM raw_lines),
ne AS (SELECT file_name, line_no, list_transform(string_split(text, ','), lambda f: trim(f)) AS fields FROM l WHERE text <> ''),
heads AS (SELECT file_name, min(line_no) AS first_line, arg_min(fields, line_no) AS ff FROM ne GROUP BY file_name),
data AS (
    SELECT ne.file_name, ne.line_no, ne.fields, len(ne.fields) AS width FROM ne JOIN heads h USING (file_name)
    WHERE NOT (ne.line_no = h.first_line AND NOT regexp_full_match(h.ff[1], '{_NUMBER}')))"""

LOAD_LABELED_CSV_SQL = f"""WITH {_CSV_DATA},
per_file AS (SELECT file_name, arg_min(width, line_no) AS w, count(*) AS n_data FROM data GROUP BY file_name),
bad AS (
    SELECT d.file_name, min(d.line_no) AS first_bad FROM data d JOIN per_file p USING (file_name)
    WHERE p.w < 2 OR d.width <> p.w OR NOT list_bool_and(list_transform(d.fields, lambda f: regexp_full_match(f, '{_NUMBER}')))
    GROUP BY d.file_name),
files AS (SELECT DISTINCT file_name FROM raw_lines)
SELECT f.file_name, b.first_bad IS NULL AS ok,
       CASE WHEN b.first_bad IS NULL THEN coalesce(p.n_data, 0) ELSE 0 END AS n_rows,
       CASE WHEN b.first_bad IS NULL THEN CAST(p.w - 1 AS INTEGER) END AS n_features,
       b.first_bad AS first_bad_line
FROM files f LEFT JOIN per_file p USING (file_name) LEFT JOIN bad b USING (file_name)"""

FILTER_WELL_FORMED_LINES_SQL = f"""WITH {_CSV_DATA},
expected AS (
    SELECT file_name, width AS k FROM (
        SELECT file_name, width, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, width DESC) AS rn
        FROM data GROUP BY file_name, width)
    WHERE rn = 1)
SELECT d.file_name, d.line_no, array_to_string(d.fields, ',') AS clean_line
FROM data d JOIN expected e USING (file_name) WHERE d.width = e.k"""

# ---------------------------------------------------------------- clean rows through stored models

# Clean rows of one dataset walked through every tree of the chosen models (``chosen``: model_id, role).
_ROW_WALK = """rws AS (
    SELECT c.row_key, c.label AS truth, c.features, ch.model_id, ch.role FROM clean c
    JOIN models m ON m.dataset = c.dataset JOIN chosen ch ON ch.model_id = m.model_id),
walk AS (
    SELECT r.row_key, r.role, r.truth, n.model_id, n.tree_id, n.node_id, n.depth, n.feature, n.threshold,
           n.left_child, n.right_child, n.label, r.features
    FROM rws r JOIN tree_nodes n ON n.model_id = r.model_id AND n.node_id = 0
    UNION ALL
    SELECT w.row_key, w.role, w.truth, c.model_id, c.tree_id, c.node_id, c.depth, c.feature, c.threshold,
           c.left_child, c.right_child, c.label, w.features
    FROM walk w JOIN tree_nodes c ON c.model_id = w.model_id AND c.tree_id = w.tree_id
         AND c.node_id = CASE WHEN CAST(w.features[w.feature + 1] AS DOUBLE) <= w.threshold THEN w.left_child ELSE w.right_child END
    WHERE w.feature >= 0)"""

PREDICTION_AGREEMENT_SQL = f"""WITH RECURSIVE {_CURATED},
chosen AS (
    SELECT model_id, 'a' AS role FROM models WHERE status = 'active' AND dataset = 'cell_nuclei' AND model_kind = 'forest'
    UNION ALL
    SELECT model_id, 'b' AS role FROM models WHERE status = 'active' AND dataset = 'cell_nuclei' AND model_kind = 'tree'),
{_ROW_WALK},
leaves AS (SELECT row_key, role, truth, tree_id, label FROM walk WHERE feature < 0),
votes AS (SELECT row_key, role, truth, label, count(*) AS v FROM leaves GROUP BY ALL),
pred AS (
    SELECT row_key, role, truth, label FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, role ORDER BY v DESC, label) AS rn FROM votes) WHERE rn = 1),
per_row AS (
    SELECT c.row_key, c.label AS truth, a.label AS pa, b.label AS pb FROM clean c
    LEFT JOIN (SELECT * FROM pred WHERE role = 'a') a USING (row_key)
    LEFT JOIN (SELECT * FROM pred WHERE role = 'b') b USING (row_key)
    WHERE c.dataset = 'cell_nuclei')
SELECT count(*) AS n_rows, count(*) FILTER (WHERE pa IS DISTINCT FROM pb) AS n_disagree,
       coalesce(CAST(count(*) FILTER (WHERE pa = truth) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0), 0.0) AS accuracy_a,
       coalesce(CAST(count(*) FILTER (WHERE pb = truth) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0), 0.0) AS accuracy_b
FROM per_row"""

NODE_OCCUPANCY_SQL = f"""WITH RECURSIVE {_CURATED},
chosen AS (SELECT model_id, 'a' AS role FROM models WHERE status = 'active' AND dataset = 'terrain_cover' AND model_kind = 'forest'),
{_ROW_WALK},
counts AS (SELECT tree_id, node_id, truth AS label, count(*) AS c FROM walk GROUP BY ALL),
stats AS (
    SELECT tree_id, node_id, label, CAST(sum(c) OVER (PARTITION BY tree_id, node_id) AS BIGINT) AS n,
           CAST(sum(c * c) OVER (PARTITION BY tree_id, node_id) AS BIGINT) AS s2,
           row_number() OVER (PARTITION BY tree_id, node_id ORDER BY c DESC, label) AS rn
    FROM counts)
SELECT CAST(t.tree_id AS INTEGER) AS tree_id, CAST(t.node_id AS INTEGER) AS node_id, coalesce(s.n, 0) AS n_rows,
       coalesce(1.0 - CAST(s.s2 AS DOUBLE) / (CAST(s.n AS DOUBLE) * CAST(s.n AS DOUBLE)), 0.0) AS gini,
       CAST(s.label AS INTEGER) AS label, CAST(t.label AS INTEGER) AS stored_label
FROM tree_nodes t LEFT JOIN (SELECT * FROM stats WHERE rn = 1) s USING (tree_id, node_id)
WHERE t.model_id IN (SELECT model_id FROM chosen)"""

STATEMENTS.update(
    {
        "load_labeled_csv": LOAD_LABELED_CSV_SQL,
        "filter_well_formed_lines": FILTER_WELL_FORMED_LINES_SQL,
        "prediction_agreement": PREDICTION_AGREEMENT_SQL,
        "node_occupancy": NODE_OCCUPANCY_SQL,
    }
)

REQUEST_DRIFT_SQL = f"""WITH {_CURATED}, {_EDGES},
usual AS (SELECT dataset, feature, bin, count(*) AS c, sum(count(*)) OVER (PARTITION BY dataset, feature) AS n FROM binned GROUP BY dataset, feature, bin),
sent AS (
    SELECT DISTINCT ON (r.request_id) r.model_id, m.dataset, r.features,
           {_utc_day("r.requested_at")} - CAST(isodow({_utc_day("r.requested_at")}) - 1 AS INTEGER) AS week
    FROM score_requests r JOIN models m USING (model_id) WHERE m.status = 'active'),
elements AS (
    SELECT s.model_id, s.dataset, s.week, x.feature, x.e, CAST(s.features[x.feature + 1] AS DOUBLE) AS v
    FROM sent s JOIN edge_lists x USING (dataset)),
placed AS (
    SELECT model_id, dataset, week, feature,
           CASE WHEN isfinite(v) THEN least(len(list_filter(e, lambda u: u < v)), 31) END AS bin
    FROM elements),
sizes AS (SELECT model_id, dataset, week, feature, count(bin) AS n_values, count(*) - count(bin) AS n_missing FROM placed GROUP BY ALL),
now AS (SELECT model_id, dataset, week, feature, bin, count(*) AS c FROM placed GROUP BY ALL)
SELECT s.model_id, s.week, s.feature, any_value(s.n_values) AS n_values, any_value(s.n_missing) AS n_missing,
       CASE WHEN any_value(s.n_values) > 0 THEN sum(abs(coalesce(p.c, 0) / s.n_values - coalesce(u.c / u.n, 0))) / 2 END AS drift
FROM sizes s CROSS JOIN range(32) t(b)
LEFT JOIN now p ON p.model_id = s.model_id AND p.week = s.week AND p.feature = s.feature AND p.bin = b
LEFT JOIN usual u ON u.dataset = s.dataset AND u.feature = s.feature AND u.bin = b
GROUP BY s.model_id, s.week, s.feature"""

FEATURE_IMPORTANCE_SQL = """WITH decreases AS (
    SELECT p.model_id, p.feature,
           p.sample_count * p.gini - coalesce(l.sample_count * l.gini, 0) - coalesce(r.sample_count * r.gini, 0) AS d
    FROM tree_nodes p
    LEFT JOIN tree_nodes l ON l.model_id = p.model_id AND l.tree_id = p.tree_id AND l.node_id = p.left_child
    LEFT JOIN tree_nodes r ON r.model_id = p.model_id AND r.tree_id = p.tree_id AND r.node_id = p.right_child
    WHERE NOT p.is_leaf),
per_feature AS (SELECT model_id, CAST(feature AS INTEGER) AS feature, sum(d) AS gini_decrease FROM decreases GROUP BY ALL),
totals AS (SELECT model_id, sum(gini_decrease) AS total FROM per_feature GROUP BY model_id)
SELECT model_id, feature, gini_decrease, CASE WHEN total > 1e-9 THEN gini_decrease / total END AS importance
FROM per_feature JOIN totals USING (model_id)"""

STATEMENTS.update({"request_drift": REQUEST_DRIFT_SQL, "feature_importance": FEATURE_IMPORTANCE_SQL})

EXPLAIN_PREDICTIONS_SQL = f"""WITH RECURSIVE {_WALK},
tests AS (
    SELECT w.request_id, s.model_id, s.prediction, CAST(w.feature AS INTEGER) AS feature, w.threshold, CAST(w.features[w.feature + 1] AS DOUBLE) AS value
    FROM walk w JOIN scores s USING (request_id) WHERE s.status = 'ok' AND w.feature >= 0)
SELECT request_id, model_id, feature, any_value(value) AS value, max(threshold) FILTER (WHERE NOT coalesce(value <= threshold, false)) AS lower,
       min(threshold) FILTER (WHERE value <= threshold) AS upper, prediction
FROM tests GROUP BY request_id, model_id, feature, prediction"""

TRIAGE_PREDICTIONS_SQL = f"""WITH RECURSIVE {_WALK}, {_TRUTH},
sizes AS (SELECT model_id, count(DISTINCT tree_id) AS n_trees FROM tree_nodes GROUP BY model_id),
served AS (
    SELECT s.request_id, s.model_id, s.prediction, s.votes, z.n_trees, t.label AS truth
    FROM scores s JOIN sizes z USING (model_id) LEFT JOIN truth t USING (request_id) WHERE s.status = 'ok'),
enough AS (
    SELECT a.model_id, a.votes
    FROM (SELECT DISTINCT model_id, votes FROM served WHERE truth IS NOT NULL) a
    JOIN served b ON b.model_id = a.model_id AND b.votes >= a.votes AND b.truth IS NOT NULL
    GROUP BY ALL HAVING 20 * count(*) FILTER (WHERE b.prediction = b.truth) >= 17 * count(*)),
least AS (SELECT model_id, min(votes) AS min_votes FROM enough GROUP BY model_id)
SELECT request_id, model_id, prediction, votes / n_trees AS vote_share, min_votes / n_trees AS min_share,
       CASE WHEN votes >= min_votes THEN 'accept' ELSE 'review' END AS decision
FROM served LEFT JOIN least USING (model_id)"""

STATEMENTS.update({"explain_predictions": EXPLAIN_PREDICTIONS_SQL, "triage_predictions": TRIAGE_PREDICTIONS_SQL})
