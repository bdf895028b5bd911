"""Names, types and defaults shared by every job.

The values in this module define the data layout of the head-to-head
pipeline: the columns a match table must carry, the sixteen model features
in the order models index them, the modelled surfaces and the boosting
parameters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Surfaces that get a model, lower-cased, in the order results are reported.
SURFACES = ("clay", "grass", "hard")

# The sixteen features, in the order the models index them.
FEATURES = (
    "rank_1", "rank_2", "prior_wins_1", "prior_wins_2", "prior_meetings",
    "prior_win_rate_1", "aces_1", "aces_2", "double_faults_1", "double_faults_2",
    "bp_saved_1", "bp_saved_2", "bp_faced_1", "bp_faced_2", "age_1", "age_2",
)

# Winner/loser source columns of each oriented statistic (side 1 / side 2 base name).
ORIENTED_STATS = (
    ("rank", "winner_rank", "loser_rank"),
    ("aces", "w_ace", "l_ace"),
    ("double_faults", "w_df", "l_df"),
    ("bp_saved", "w_bpSaved", "l_bpSaved"),
    ("bp_faced", "w_bpFaced", "l_bpFaced"),
    ("age", "winner_age", "loser_age"),
)

# Columns the fast profile orients by swapping the 'w_' prefix for 'l_'.
PATTERN_COLUMNS = (
    "w_ace", "l_ace", "w_df", "l_df", "w_bpSaved", "l_bpSaved",
    "w_bpFaced", "l_bpFaced", "winner_age", "loser_age",
)

# Rank given to a missing ranking by the fast profile.
MISSING_RANK = 999

# The full raw match schema, in column order.
MATCH_COLUMNS = (
    ("match_id", T.LongType()), ("tourney_id", T.StringType()),
    ("tourney_name", T.StringType()), ("surface", T.StringType()),
    ("draw_size", T.IntegerType()), ("tourney_level", T.StringType()),
    ("tourney_date", T.IntegerType()), ("match_num", T.IntegerType()),
    ("winner_id", T.LongType()), ("winner_seed", T.IntegerType()),
    ("winner_entry", T.StringType()), ("winner_name", T.StringType()),
    ("winner_hand", T.StringType()), ("winner_ht", T.DoubleType()),
    ("winner_ioc", T.StringType()), ("winner_age", T.DoubleType()),
    ("loser_id", T.LongType()), ("loser_seed", T.IntegerType()),
    ("loser_entry", T.StringType()), ("loser_name", T.StringType()),
    ("loser_hand", T.StringType()), ("loser_ht", T.DoubleType()),
    ("loser_ioc", T.StringType()), ("loser_age", T.DoubleType()),
    ("score", T.StringType()), ("best_of", T.IntegerType()),
    ("round", T.StringType()), ("minutes", T.DoubleType()),
    ("w_ace", T.DoubleType()), ("w_df", T.DoubleType()), ("w_svpt", T.DoubleType()),
    ("w_1stIn", T.DoubleType()), ("w_1stWon", T.DoubleType()),
    ("w_2ndWon", T.DoubleType()), ("w_SvGms", T.DoubleType()),
    ("w_bpSaved", T.DoubleType()), ("w_bpFaced", T.DoubleType()),
    ("l_ace", T.DoubleType()), ("l_df", T.DoubleType()), ("l_svpt", T.DoubleType()),
    ("l_1stIn", T.DoubleType()), ("l_1stWon", T.DoubleType()),
    ("l_2ndWon", T.DoubleType()), ("l_SvGms", T.DoubleType()),
    ("l_bpSaved", T.DoubleType()), ("l_bpFaced", T.DoubleType()),
    ("winner_rank", T.DoubleType()), ("winner_rank_points", T.DoubleType()),
    ("loser_rank", T.DoubleType()), ("loser_rank_points", T.DoubleType()),
)

MATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MATCH_COLUMNS])

# The seventeen columns the feature jobs read; a source must carry them with these types.
REQUIRED_MATCH_COLUMNS = (
    "match_id", "tourney_date", "surface", "winner_name", "loser_name",
    "winner_rank", "loser_rank", "w_ace", "l_ace", "w_df", "l_df",
    "w_bpSaved", "l_bpSaved", "w_bpFaced", "l_bpFaced", "winner_age", "loser_age",
)

NODE_TYPE = T.StructType([
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("missing_left", T.BooleanType()),
    T.StructField("value", T.DoubleType()),
])
TREES_TYPE = T.ArrayType(T.ArrayType(NODE_TYPE))

# Stored form of one model version.
MODEL_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("player_1", T.StringType()),
    T.StructField("player_2", T.StringType()),
    T.StructField("surface", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("model_kind", T.StringType()),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("n_rows", T.LongType()),
    T.StructField("pos_weight", T.DoubleType()),
    T.StructField("base_prob", T.DoubleType()),
    T.StructField("trees", TREES_TYPE),
    T.StructField("trained_at", T.TimestampType()),
])

MODEL_KEY = ("player_1", "player_2", "surface", "profile")

# Boosting parameters: the defaults of the gradient-boosting library the models follow.
BOOST_ROUNDS = 100
LEARNING_RATE = 0.3
MAX_DEPTH = 6
L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.0
MIN_CHILD_HESSIAN = 1.0

# Default-profile weight of positive rows when a group has none.
EMPTY_POSITIVE_WEIGHT = 1.5

# Smallest total weight that can hold a split: two children of hessian >= 1 each,
# with a row's hessian at most a quarter of its weight.
MIN_SPLITTABLE_WEIGHT = 8.0

PROFILES = ("full", "fast")
