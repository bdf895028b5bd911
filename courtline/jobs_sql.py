"""Plain-SQL statements of what several jobs in :mod:`courtline.jobs` return.

Each constant is standard SQL over views named after the tables
(``matches``, ``matchup_requests``, ``saved_models``, ``match_feed``) that a
single-node SQL engine such as DuckDB can run. The tests compare the Spark
jobs with them on small tables.
"""

# Named matches with NaN as NULL, lower-cased names, the ordered pair and the label.
_CLEAN = """
WITH c0 AS (
  SELECT match_id, tourney_date, surface, lower(winner_name) AS w, lower(loser_name) AS l,
         CASE WHEN isnan(winner_rank) THEN NULL ELSE winner_rank END AS winner_rank, CASE WHEN isnan(loser_rank) THEN NULL ELSE loser_rank END AS loser_rank,
         CASE WHEN isnan(w_ace) THEN NULL ELSE w_ace END AS w_ace, CASE WHEN isnan(l_ace) THEN NULL ELSE l_ace END AS l_ace,
         CASE WHEN isnan(w_df) THEN NULL ELSE w_df END AS w_df, CASE WHEN isnan(l_df) THEN NULL ELSE l_df END AS l_df,
         CASE WHEN isnan(w_bpSaved) THEN NULL ELSE w_bpSaved END AS w_bpSaved, CASE WHEN isnan(l_bpSaved) THEN NULL ELSE l_bpSaved END AS l_bpSaved,
         CASE WHEN isnan(w_bpFaced) THEN NULL ELSE w_bpFaced END AS w_bpFaced, CASE WHEN isnan(l_bpFaced) THEN NULL ELSE l_bpFaced END AS l_bpFaced,
         CASE WHEN isnan(winner_age) THEN NULL ELSE winner_age END AS winner_age, CASE WHEN isnan(loser_age) THEN NULL ELSE loser_age END AS loser_age
  FROM matches WHERE winner_name IS NOT NULL AND loser_name IS NOT NULL
), c AS (
  SELECT *, least(w, l) AS player_1, greatest(w, l) AS player_2,
         CAST(w = least(w, l) AS INTEGER) AS label
  FROM c0
)"""

# Running history over the cleaned rows (all surfaces).
_HISTORY = _CLEAN + """, h AS (
  SELECT *,
    CAST(count(*) OVER win - 1 AS BIGINT) AS prior_meetings,
    CAST(coalesce(sum(label) OVER win, 0) - label AS BIGINT) AS prior_wins_1
  FROM c
  WINDOW win AS (PARTITION BY player_1, player_2 ORDER BY tourney_date ASC NULLS LAST, match_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), hh AS (
  SELECT *, prior_meetings - prior_wins_1 AS prior_wins_2,
         coalesce(CAST(prior_wins_1 AS DOUBLE) / nullif(prior_meetings, 0), 0.0) AS prior_win_rate_1
  FROM h
)"""

_FEATURES_FULL = _HISTORY + """, f AS (
  SELECT match_id, player_1, player_2, lower(surface) AS surface, tourney_date, label,
    CASE WHEN label = 1 THEN winner_rank ELSE loser_rank END AS rank_1,
    CASE WHEN label = 1 THEN loser_rank ELSE winner_rank END AS rank_2,
    prior_wins_1, prior_wins_2, prior_meetings, prior_win_rate_1,
    CASE WHEN label = 1 THEN w_ace ELSE l_ace END AS aces_1,
    CASE WHEN label = 1 THEN l_ace ELSE w_ace END AS aces_2,
    CASE WHEN label = 1 THEN w_df ELSE l_df END AS double_faults_1,
    CASE WHEN label = 1 THEN l_df ELSE w_df END AS double_faults_2,
    CASE WHEN label = 1 THEN w_bpSaved ELSE l_bpSaved END AS bp_saved_1,
    CASE WHEN label = 1 THEN l_bpSaved ELSE w_bpSaved END AS bp_saved_2,
    CASE WHEN label = 1 THEN w_bpFaced ELSE l_bpFaced END AS bp_faced_1,
    CASE WHEN label = 1 THEN l_bpFaced ELSE w_bpFaced END AS bp_faced_2,
    CASE WHEN label = 1 THEN winner_age ELSE loser_age END AS age_1,
    CASE WHEN label = 1 THEN loser_age ELSE winner_age END AS age_2
  FROM hh
)"""

_FEATURE_LIST = """match_id, player_1, player_2, surface, tourney_date, label, rank_1, rank_2,
  prior_wins_1, prior_wins_2, prior_meetings, prior_win_rate_1, aces_1, aces_2, double_faults_1,
  double_faults_2, bp_saved_1, bp_saved_2, bp_faced_1, bp_faced_2, age_1, age_2"""

_H2H = _CLEAN + """, g AS (
  SELECT player_1, player_2, lower(surface) AS surface, count(*) AS meetings,
         count(*) FILTER (WHERE label = 1) AS wins_1, count(*) FILTER (WHERE label = 0) AS wins_2
  FROM c WHERE lower(surface) IN ('clay', 'grass', 'hard')
  GROUP BY 1, 2, 3
)"""

_TRAINING_GROUPS = _CLEAN + """, g AS (
  SELECT player_1, player_2, lower(surface) AS surface, count(*) AS n_rows,
         count(*) FILTER (WHERE label = 1) AS wins_1, count(*) FILTER (WHERE label = 0) AS wins_2
  FROM c WHERE lower(surface) IN ('clay', 'grass', 'hard')
    AND player_1 <> '' AND player_2 <> '' AND player_1 <> player_2
  GROUP BY 1, 2, 3
), gp AS (
  SELECT *, CASE WHEN wins_1 = 0 THEN CAST(n_rows AS DOUBLE)
                 ELSE n_rows / 2.0 + wins_2 END AS full_weight
  FROM g
)"""

_REQUESTS = """
, r AS (
  SELECT request_id, lower(name_a) AS a, lower(name_b) AS b FROM matchup_requests
), rs AS (
  SELECT request_id,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END AS player_1,
    CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN greatest(a, b) END AS player_2,
    coalesce(a IS NOT NULL AND b IS NOT NULL AND a <> '' AND b <> '' AND a <> b, false) AS valid
  FROM r
), rx AS (
  SELECT rs.*, s.surface FROM rs CROSS JOIN (VALUES ('clay'), ('grass'), ('hard')) s(surface)
)"""

_CURRENT_MODELS = """
, cur AS (
  SELECT * FROM saved_models
  QUALIFY row_number() OVER (PARTITION BY player_1, player_2, surface, profile
                             ORDER BY trained_at DESC, model_id DESC) = 1
)"""

CANONICAL_PAIR = _CLEAN + "\nSELECT match_id, player_1, player_2, label FROM c"

OUTCOME_LABEL = _CLEAN + "\nSELECT match_id, w AS winner, player_1, label FROM c"

NORMALIZE_NAMES = _CLEAN + "\nSELECT match_id, w AS winner_name, l AS loser_name FROM c"

PLAYER_ROSTER = _CLEAN + """
SELECT player, CAST(row_number() OVER (ORDER BY player) AS INTEGER) AS position
FROM (SELECT w AS player FROM c UNION SELECT l FROM c)"""

IMPUTE_RANKS = _CLEAN + """
SELECT match_id, coalesce(CAST(trunc(winner_rank) AS INTEGER), 999) AS winner_rank,
       coalesce(CAST(trunc(loser_rank) AS INTEGER), 999) AS loser_rank FROM c"""

ORIENT_RANKS = _FEATURES_FULL + "\nSELECT match_id, player_1, player_2, rank_1, rank_2 FROM f"

ORIENT_SERVE_STATS = _FEATURES_FULL + """
SELECT match_id, aces_1, aces_2, double_faults_1, double_faults_2, bp_saved_1, bp_saved_2,
       bp_faced_1, bp_faced_2 FROM f"""

ORIENT_AGES = _FEATURES_FULL + "\nSELECT match_id, age_1, age_2 FROM f"

ORDER_HISTORY = _HISTORY + "\nSELECT match_id, player_1, player_2, prior_meetings + 1 AS position FROM hh"

PAIR_HISTORY = _HISTORY + """
SELECT match_id, player_1, player_2, prior_wins_1, prior_wins_2, prior_meetings FROM hh"""

PRIOR_WIN_RATE = _HISTORY + "\nSELECT match_id, prior_win_rate_1 FROM hh"

LATEST_FOR_PAIR = _CLEAN + """
SELECT player_1, player_2, match_id, tourney_date, surface FROM c
QUALIFY row_number() OVER (PARTITION BY player_1, player_2
                           ORDER BY tourney_date DESC NULLS FIRST, match_id DESC) = 1"""

LATEST_ON_SURFACE = _CLEAN + """
SELECT player_1, player_2, lower(surface) AS surface, match_id, tourney_date FROM c
WHERE lower(surface) IN ('clay', 'grass', 'hard')
QUALIFY row_number() OVER (PARTITION BY player_1, player_2, lower(surface)
                           ORDER BY tourney_date DESC NULLS FIRST, match_id DESC) = 1"""

MATCH_FEATURES_FULL = _FEATURES_FULL + "\nSELECT " + _FEATURE_LIST + " FROM f"

MATCH_FEATURES_FAST = _FEATURES_FULL + """
SELECT match_id, player_1, player_2, surface, tourney_date, label,
  CASE WHEN label = 1 THEN coalesce(CAST(trunc(winner_rank) AS INTEGER), 999)
       ELSE coalesce(CAST(trunc(loser_rank) AS INTEGER), 999) END AS rank_1,
  CASE WHEN label = 1 THEN coalesce(CAST(trunc(loser_rank) AS INTEGER), 999)
       ELSE coalesce(CAST(trunc(winner_rank) AS INTEGER), 999) END AS rank_2,
  prior_wins_1, prior_wins_2, prior_meetings, prior_win_rate_1, aces_1, aces_2, double_faults_1,
  double_faults_2, bp_saved_1, bp_saved_2, bp_faced_1, bp_faced_2,
  winner_age AS age_1, winner_age AS age_2
FROM (SELECT f.*, hh.winner_rank, hh.loser_rank, hh.winner_age FROM f JOIN hh USING (match_id))"""

SCORING_SNAPSHOT = _FEATURES_FULL + "\nSELECT " + _FEATURE_LIST + """ FROM f
WHERE player_1 <> '' AND player_2 <> '' AND player_1 <> player_2
QUALIFY row_number() OVER (PARTITION BY player_1, player_2
                           ORDER BY tourney_date DESC NULLS FIRST, match_id DESC) = 1"""

FILTER_SURFACE = _FEATURES_FULL + """
SELECT match_id, player_1, player_2, surface, prior_meetings, prior_wins_1 FROM f
WHERE surface = 'clay'"""

FILTER_PAIR = _FEATURES_FULL + _REQUESTS + """
SELECT match_id, player_1, player_2, label, prior_meetings FROM f
WHERE (player_1, player_2) IN (SELECT player_1, player_2 FROM rs WHERE player_1 IS NOT NULL)"""

HEAD_TO_HEAD = _H2H + "\nSELECT player_1, player_2, surface, meetings, wins_1, wins_2 FROM g"

HEAD_TO_HEAD_BY_YEAR = _CLEAN + """
SELECT player_1, player_2, CAST(tourney_date // 10000 AS INTEGER) AS season, count(*) AS meetings,
       count(*) FILTER (WHERE label = 1) AS wins_1, count(*) FILTER (WHERE label = 0) AS wins_2
FROM c GROUP BY 1, 2, 3"""

PLAYER_RECORDS = _CLEAN + """
SELECT player, surface, count(*) AS matches, count(*) FILTER (WHERE won = 1) AS wins,
       count(*) FILTER (WHERE won = 0) AS losses
FROM (SELECT w AS player, lower(surface) AS surface, 1 AS won FROM c
      UNION ALL SELECT l, lower(surface), 0 FROM c)
WHERE surface IN ('clay', 'grass', 'hard')
GROUP BY 1, 2"""

CLASS_WEIGHT = _H2H + """
SELECT player_1, player_2, surface, meetings, wins_1,
       coalesce(meetings / nullif(2.0 * wins_1, 0), 1.5) AS pos_weight FROM g"""

MODEL_KEY = _H2H + """
SELECT player_1, player_2, surface, concat_ws('_', player_1, player_2, surface) AS model_key FROM g"""

TOP_RIVALRIES = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY meetings DESC, player_1, player_2) AS INTEGER) AS rank,
       player_1, player_2, meetings, wins_1, wins_2
FROM (SELECT player_1, player_2, count(*) AS meetings,
             count(*) FILTER (WHERE label = 1) AS wins_1, count(*) FILTER (WHERE label = 0) AS wins_2
      FROM c WHERE player_1 <> '' AND player_2 <> '' AND player_1 <> player_2 GROUP BY 1, 2)
ORDER BY meetings DESC, player_1, player_2 LIMIT 100"""

TRAINING_PLAN = _TRAINING_GROUPS + """
SELECT player_1, player_2, surface, n_rows, wins_1, wins_2, full_weight,
  CASE WHEN wins_1 = 0 OR wins_2 = 0 OR full_weight < 8 THEN 'constant' ELSE 'boosted' END AS full_kind,
  CASE WHEN wins_1 = 0 OR wins_2 = 0 OR n_rows < 8 THEN 'constant' ELSE 'boosted' END AS fast_kind
FROM gp"""

CONSTANT_MODELS = _TRAINING_GROUPS + """
SELECT player_1, player_2, surface, 'full' AS profile, n_rows, wins_1,
  CASE WHEN wins_1 = 0 THEN 0.0 ELSE (n_rows / 2.0) / (n_rows / 2.0 + wins_2) END AS base_prob
FROM gp WHERE wins_1 = 0 OR wins_2 = 0 OR full_weight < 8
UNION ALL
SELECT player_1, player_2, surface, 'fast', n_rows, wins_1, CAST(wins_1 AS DOUBLE) / n_rows
FROM gp WHERE wins_1 = 0 OR wins_2 = 0 OR n_rows < 8"""

EXPAND_REQUESTS = "WITH x AS (SELECT 1)" + _REQUESTS + """
SELECT request_id, surface, player_1, player_2, valid FROM rx"""

HEAD_TO_HEAD_REQUESTS = _H2H + _REQUESTS + """
, pairs AS (SELECT DISTINCT player_1, player_2 FROM c)
SELECT rx.request_id, rx.surface, rx.player_1, rx.player_2,
  CASE WHEN NOT rx.valid THEN 'invalid_request'
       WHEN p.player_1 IS NULL THEN 'no_pair_history'
       WHEN g.player_1 IS NULL THEN 'no_surface_history' ELSE 'ok' END AS status,
  CASE WHEN rx.valid THEN g.meetings END AS meetings, CASE WHEN rx.valid THEN g.wins_1 END AS wins_1,
  CASE WHEN rx.valid THEN g.wins_2 END AS wins_2
FROM rx
LEFT JOIN pairs p ON p.player_1 = rx.player_1 AND p.player_2 = rx.player_2
LEFT JOIN g ON g.player_1 = rx.player_1 AND g.player_2 = rx.player_2 AND g.surface = rx.surface"""

REQUEST_STATUS = _H2H + _REQUESTS + """
, pairs AS (SELECT DISTINCT player_1, player_2 FROM c)
, m AS (SELECT DISTINCT player_1, player_2, surface FROM saved_models WHERE profile = 'full')
SELECT rx.request_id, rx.surface, rx.player_1, rx.player_2,
  CASE WHEN NOT rx.valid THEN 'invalid_request'
       WHEN p.player_1 IS NULL THEN 'no_pair_history'
       WHEN g.player_1 IS NULL THEN 'no_surface_history'
       WHEN m.player_1 IS NULL THEN 'no_model' ELSE 'ok' END AS status
FROM rx
LEFT JOIN pairs p ON p.player_1 = rx.player_1 AND p.player_2 = rx.player_2
LEFT JOIN g ON g.player_1 = rx.player_1 AND g.player_2 = rx.player_2 AND g.surface = rx.surface
LEFT JOIN m ON m.player_1 = rx.player_1 AND m.player_2 = rx.player_2 AND m.surface = rx.surface"""

DISPLAY_NAME = _CLEAN + """
SELECT kind, value, concat(upper(substr(value, 1, 1)), lower(substr(value, 2))) AS display
FROM (SELECT 'player' AS kind, player AS value FROM (SELECT w AS player FROM c UNION SELECT l FROM c)
      UNION ALL SELECT 'surface', s FROM (VALUES ('clay'), ('grass'), ('hard')) t(s))"""

MATCH_QUALITY_REPORT = """
SELECT count(*) AS rows,
  count(*) FILTER (WHERE winner_name IS NULL OR loser_name IS NULL) AS null_name_rows,
  count(*) FILTER (WHERE winner_name = '' OR loser_name = '') AS empty_name_rows,
  count(*) FILTER (WHERE lower(winner_name) = lower(loser_name)) AS self_match_rows,
  count(*) FILTER (WHERE tourney_date IS NULL) AS null_date_rows,
  count(*) FILTER (WHERE lower(surface) IS NULL OR lower(surface) NOT IN ('clay', 'grass', 'hard'))
    AS unmodelled_rows,
  count(*) FILTER (WHERE isnan(winner_ht) OR isnan(winner_age) OR isnan(loser_ht) OR isnan(loser_age)
    OR isnan(minutes) OR isnan(w_ace) OR isnan(w_df) OR isnan(w_svpt) OR isnan(w_1stIn)
    OR isnan(w_1stWon) OR isnan(w_2ndWon) OR isnan(w_SvGms) OR isnan(w_bpSaved) OR isnan(w_bpFaced)
    OR isnan(l_ace) OR isnan(l_df) OR isnan(l_svpt) OR isnan(l_1stIn) OR isnan(l_1stWon)
    OR isnan(l_2ndWon) OR isnan(l_SvGms) OR isnan(l_bpSaved) OR isnan(l_bpFaced)
    OR isnan(winner_rank) OR isnan(winner_rank_points) OR isnan(loser_rank)
    OR isnan(loser_rank_points)) AS nan_rows,
  (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
     SELECT * EXCLUDE (match_id), count(*) AS n FROM matches GROUP BY ALL)) AS repeated_rows
FROM matches"""

MODEL_COVERAGE = _TRAINING_GROUPS + _CURRENT_MODELS + """
, grid AS (SELECT * FROM (VALUES ('full'), ('fast')) p(profile),
                         (VALUES ('clay'), ('grass'), ('hard')) s(surface))
, gg AS (SELECT g.player_1, g.player_2, g.surface, p.profile
         FROM g CROSS JOIN (VALUES ('full'), ('fast')) p(profile))
SELECT grid.profile, grid.surface,
  (SELECT count(*) FROM gg WHERE gg.profile = grid.profile AND gg.surface = grid.surface) AS groups,
  (SELECT count(*) FROM gg JOIN cur USING (player_1, player_2, surface, profile)
    WHERE gg.profile = grid.profile AND gg.surface = grid.surface) AS covered,
  (SELECT count(*) FROM gg ANTI JOIN cur USING (player_1, player_2, surface, profile)
    WHERE gg.profile = grid.profile AND gg.surface = grid.surface) AS missing,
  (SELECT count(*) FROM cur ANTI JOIN gg USING (player_1, player_2, surface, profile)
    WHERE cur.profile = grid.profile AND cur.surface = grid.surface) AS orphaned
FROM grid"""

LOAD_MODELS = """
WITH x AS (SELECT 1)""" + _CURRENT_MODELS + """
SELECT player_1, player_2, surface, profile, model_id, model_kind, feature_cols, base_prob, trees,
       CAST(len(feature_cols) AS INTEGER) AS n_features, CAST(len(trees) AS INTEGER) AS n_trees
FROM cur"""

_FEED_WINNERS = """
WITH fw AS (
  SELECT * EXCLUDE (ingested_at) FROM match_feed
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1
)"""

MERGE_MATCH_FEED = _FEED_WINNERS + """
SELECT * FROM fw
UNION ALL
SELECT * FROM matches WHERE match_id NOT IN (SELECT match_id FROM fw)"""

MERGE_FEED_SUMMARY = _FEED_WINNERS + """
, ids AS (SELECT DISTINCT match_id FROM match_feed)
SELECT
  (SELECT count(*) FROM match_feed) AS feed_rows,
  (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT)
     FROM (SELECT *, count(*) AS n FROM match_feed GROUP BY ALL)) AS resent_rows,
  (SELECT count(*) FROM ids WHERE match_id NOT IN (SELECT match_id FROM matches)) AS inserted,
  (SELECT count(*) FROM (SELECT * FROM fw WHERE match_id IN (SELECT match_id FROM matches)
                         EXCEPT SELECT * FROM matches)) AS updated,
  (SELECT count(*) FROM (SELECT * FROM fw INTERSECT SELECT * FROM matches)) AS unchanged"""


# The match table after upserting the feed, newest arrival per match_id winning.
_MERGED = """(SELECT * EXCLUDE (ingested_at) FROM match_feed
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1
  UNION ALL
  SELECT * FROM matches WHERE match_id NOT IN (SELECT match_id FROM match_feed))"""

STREAM_HEAD_TO_HEAD = HEAD_TO_HEAD.replace("FROM matches WHERE", f"FROM {_MERGED} WHERE", 1)

STREAM_MATCH_FEATURES = MATCH_FEATURES_FULL.replace("FROM matches WHERE", f"FROM {_MERGED} WHERE", 1)

# Names and surfaces in one spelling, NaN as NULL, and why a row cannot count for a pair.
_CURATED = r"""
WITH k AS (
  SELECT * REPLACE (
    lower(trim(regexp_replace(winner_name, '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g'))) AS winner_name,
    lower(trim(regexp_replace(loser_name, '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g'))) AS loser_name,
    lower(trim(regexp_replace(surface, '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g'))) AS surface)
  FROM (SELECT match_id, tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date, match_num, winner_id,
          winner_seed, winner_entry, winner_name, winner_hand, nullif(winner_ht, 'NaN') AS winner_ht, winner_ioc,
          nullif(winner_age, 'NaN') AS winner_age, loser_id, loser_seed, loser_entry, loser_name, loser_hand,
          nullif(loser_ht, 'NaN') AS loser_ht, loser_ioc, nullif(loser_age, 'NaN') AS loser_age, score, best_of, round,
          nullif(COLUMNS('^(minutes|[wl]_.*|(winner|loser)_rank.*)$'), 'NaN')
        FROM matches)
)"""

CURATE_MATCHES = _CURATED + """
SELECT min(match_id) AS match_id, * EXCLUDE (match_id), count(*) AS copies FROM k
WHERE winner_name <> '' AND loser_name <> '' AND winner_name <> loser_name
GROUP BY ALL"""

STORE_HISTORY = """
SELECT model_id, player_1, player_2, surface, profile, model_kind, n_rows, trained_at,
       CAST(row_number() OVER v AS INTEGER) AS save_rank, lead(trained_at) OVER v AS replaced_at,
       lead(model_id) OVER v IS NULL AS is_current
FROM saved_models
WINDOW v AS (PARTITION BY player_1, player_2, surface, profile ORDER BY trained_at, model_id)"""

# Matches before and after the merge by pair; versions that differ between them.
FEED_TOUCHED_PAIRS = _FEED_WINNERS + """
, old AS (SELECT * FROM matches WHERE match_id IN (SELECT match_id FROM fw) EXCEPT SELECT * FROM fw)
, new AS (SELECT * FROM fw EXCEPT SELECT * FROM matches)
, merged AS (SELECT * FROM fw UNION ALL SELECT * FROM matches WHERE match_id NOT IN (SELECT match_id FROM fw))
, every AS (
  SELECT winner_name, loser_name, 1 AS n, 0 AS r, 0 AS a FROM new
  UNION ALL SELECT winner_name, loser_name, 0, 1, 0 FROM old
  UNION ALL SELECT winner_name, loser_name, 0, 0, 1 FROM merged)
SELECT least(lower(winner_name), lower(loser_name)) AS player_1, greatest(lower(winner_name), lower(loser_name)) AS player_2,
       CAST(sum(n) AS BIGINT) AS new_versions, CAST(sum(r) AS BIGINT) AS replaced_versions, CAST(sum(a) AS BIGINT) AS rows_after
FROM every WHERE winner_name <> '' AND loser_name <> '' AND lower(winner_name) <> lower(loser_name)
GROUP BY 1, 2 HAVING sum(n) + sum(r) > 0"""

# Every earlier match is looked up for every match, by pair and by player.
PRE_MATCH_FEATURES = _FEATURES_FULL + """
, v AS (SELECT * FROM f WHERE player_1 <> '' AND player_2 <> '' AND player_1 <> player_2 AND tourney_date IS NOT NULL)
, s AS (SELECT player_1 AS player, tourney_date AS d, aces_1 AS a, double_faults_1 AS df, bp_saved_1 AS bs, bp_faced_1 AS bf FROM v
        UNION ALL SELECT player_2, tourney_date, aces_2, double_faults_2, bp_saved_2, bp_faced_2 FROM v)
, m AS (SELECT player, d, avg(a) OVER e AS a, avg(df) OVER e AS df, avg(bs) OVER e AS bs, avg(bf) OVER e AS bf FROM s
        WINDOW e AS (PARTITION BY player ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
, pm AS (SELECT DISTINCT * FROM m)
, h2 AS (SELECT match_id, count(*) OVER e AS meetings, coalesce(sum(label) OVER e, 0) AS wins FROM v
         WINDOW e AS (PARTITION BY player_1, player_2 ORDER BY tourney_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT v.match_id, v.player_1, v.player_2, v.surface, v.tourney_date, v.label, v.rank_1, v.rank_2,
       CAST(wins AS BIGINT) AS prior_wins_1, CAST(meetings - wins AS BIGINT) AS prior_wins_2, meetings AS prior_meetings,
       coalesce(wins / nullif(CAST(meetings AS DOUBLE), 0), 0.0) AS prior_win_rate_1,
       x.a AS aces_1, y.a AS aces_2, x.df AS double_faults_1, y.df AS double_faults_2, x.bs AS bp_saved_1, y.bs AS bp_saved_2,
       x.bf AS bp_faced_1, y.bf AS bp_faced_2, v.age_1, v.age_2
FROM v JOIN h2 USING (match_id) JOIN pm x ON x.player = v.player_1 AND x.d = v.tourney_date
JOIN pm y ON y.player = v.player_2 AND y.d = v.tourney_date"""

# Curated matches from each player's side.
_SIDES = CURATE_MATCHES.replace("\nSELECT min(match_id)", "\n, once AS (SELECT min(match_id)", 1) + """)
, sides AS (
  SELECT match_id, tourney_date, winner_name AS player, loser_name AS other, 1 AS won FROM once
  UNION ALL SELECT match_id, tourney_date, loser_name, winner_name, 0 FROM once)"""

WINNING_STREAKS = _SIDES + """
, o AS (SELECT *, row_number() OVER w AS k, sum(1 - won) OVER w AS run FROM sides
        WINDOW w AS (PARTITION BY player ORDER BY tourney_date NULLS LAST, match_id))
, runs AS (SELECT player, run, count(*) AS n, min(k) AS a, max(k) AS z FROM o WHERE won = 1 GROUP BY player, run)
, best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY player ORDER BY n DESC, a) = 1)
, every AS (SELECT player, count(*) AS matches FROM o GROUP BY player)
SELECT player, matches, coalesce(n, 0) AS longest, f.match_id AS first_match_id, l.match_id AS last_match_id,
       coalesce((SELECT r.n FROM runs r WHERE r.player = every.player AND r.z = matches), 0) AS current
FROM every LEFT JOIN best USING (player) LEFT JOIN o f ON f.player = every.player AND f.k = a
LEFT JOIN o l ON l.player = every.player AND l.k = z"""

COMMON_OPPONENTS = _SIDES + """
, met AS (SELECT player, other, count(*) AS n, avg(won) AS share FROM sides GROUP BY player, other)
SELECT x.player AS player_1, y.player AS player_2, count(*) AS opponents, avg(x.share) AS share_1, avg(y.share) AS share_2,
       coalesce((SELECT n FROM met m WHERE m.player = x.player AND m.other = y.player), 0) AS meetings
FROM met x JOIN met y ON x.other = y.other AND x.player < y.player
GROUP BY x.player, y.player"""

# Each match version holds from its arrival to the next one's; stored matches hold from the start.
RECORDS_WHEN_ASKED = "WITH x AS (SELECT 1)" + _REQUESTS + """
, v0 AS (
  SELECT m.match_id, surface, winner_name, loser_name, NULL AS since, f.until FROM matches m
  LEFT JOIN (SELECT match_id, min(ingested_at) AS until FROM match_feed GROUP BY match_id) f USING (match_id)
  UNION ALL
  SELECT *, lead(since) OVER (PARTITION BY match_id ORDER BY since) FROM (
    SELECT DISTINCT match_id, surface, winner_name, loser_name, ingested_at AS since FROM match_feed)
), v AS (
  SELECT lower(surface) AS surface, since, until, lower(winner_name) AS w,
         least(lower(winner_name), lower(loser_name)) AS player_1, greatest(lower(winner_name), lower(loser_name)) AS player_2
  FROM v0 WHERE winner_name IS NOT NULL AND loser_name IS NOT NULL
), held AS (
  SELECT q.request_id, v.surface, v.w = v.player_1 AS won FROM matchup_requests q
  JOIN rs ON rs.request_id = q.request_id AND rs.valid
  JOIN v ON v.player_1 = rs.player_1 AND v.player_2 = rs.player_2
   AND (since IS NULL OR since <= requested_at) AND (until IS NULL OR requested_at < until)
), g AS (
  SELECT request_id, surface, count(*) AS meetings, count(*) FILTER (won) AS wins_1, count(*) FILTER (NOT won) AS wins_2
  FROM held GROUP BY request_id, surface
)
SELECT rx.request_id, rx.surface, rx.player_1, rx.player_2,
  CASE WHEN NOT rx.valid THEN 'invalid_request'
       WHEN rx.request_id NOT IN (SELECT request_id FROM held) THEN 'no_pair_history'
       WHEN g.meetings IS NULL THEN 'no_surface_history' ELSE 'ok' END AS status, meetings, wins_1, wins_2
FROM rx LEFT JOIN g USING (request_id, surface)"""

_FEATURE_NAMES = _FEATURE_LIST.split("label, ")[1].replace("\n", "").replace(" ", "").split(",")
_FEATURE_VALUES = f"""surface, unnest({_FEATURE_NAMES}) AS feature,
  unnest([{", ".join(f"CAST({name} AS DOUBLE)" for name in _FEATURE_NAMES)}]) AS value"""

FEATURE_DRIFT = f"""
WITH v AS (
  SELECT {_FEATURE_VALUES}, 0 AS new FROM ({MATCH_FEATURES_FULL})
  WHERE player_1 <> '' AND player_2 <> '' AND player_1 <> player_2
  UNION ALL
  SELECT {_FEATURE_VALUES}, 1 AS new FROM ({STREAM_MATCH_FEATURES})
  WHERE player_1 <> '' AND player_2 <> '' AND player_1 <> player_2 AND match_id NOT IN (SELECT match_id FROM matches)
), d AS (
  SELECT surface, feature, max(abs(o / nullif(o_all, 0) - n / nullif(n_all, 0))) AS distance FROM (
    SELECT surface, feature, sum(1 - new) OVER upto AS o, sum(new) OVER upto AS n,
           sum(1 - new) OVER whole AS o_all, sum(new) OVER whole AS n_all
    FROM v WHERE value IS NOT NULL
    WINDOW upto AS (PARTITION BY surface, feature ORDER BY value), whole AS (PARTITION BY surface, feature))
  GROUP BY surface, feature
)
SELECT s.surface, f.feature, count(*) FILTER (new = 0) AS old_rows, count(*) FILTER (new = 1) AS new_rows,
  count(*) FILTER (new = 0 AND value IS NULL) AS old_missing, count(*) FILTER (new = 1 AND value IS NULL) AS new_missing,
  any_value(distance) AS distance
FROM (VALUES ('clay'), ('grass'), ('hard')) s(surface) CROSS JOIN (SELECT unnest({_FEATURE_NAMES}) AS feature) f
LEFT JOIN v ON v.surface = s.surface AND v.feature = f.feature
LEFT JOIN d ON d.surface = s.surface AND d.feature = f.feature
GROUP BY s.surface, f.feature"""
