"""Default parameters of the rating job.

These are the constants of the original job; every operator takes them as keyword arguments.
"""

# Neighbours kept per request by the item-based score.
TOP_K = 10
# Weight of the collaborative-filtering score in the blend; the model score gets 1 - ALPHA.
ALPHA = 0.07
# Score returned when no neighbourhood evidence exists (unknown user, all-zero weights).
DEFAULT_RATING = 3.0
# Top of the star scale, used by the mean-gap and agreement similarities.
RATING_SCALE = 5.0
# Decimal places applied to weights before ranking and to errors before bucketing.
ROUND_PLACES = 9

# Boosted-tree settings of the original job: 700 trees of depth 7, learning rate 0.07.
N_TREES = 700
MAX_DEPTH = 7
LEARNING_RATE = 0.07
SEED = 0
MAX_BINS = 32

# Users with more matrix rows than this have their co-rating pairs made in several steps or tasks.
HOT_USER_ROWS = 2000
# Venues with more raters than this have them looked up by several tasks when single pairs are asked for.
HOT_ITEM_ROWS = 20_000
# Co-rated pairs that one task makes and adds up; their sums stay in its memory.
PAIRS_PER_TASK = 3_000_000
# The same for blocks of numbered venues, whose pairs are made and added up a part at a time.
PAIRS_PER_BLOCK = 30_000_000
# Batches with fewer requests than this share of the ratings have single venue pairs looked up.
FEW_REQUESTS = 0.001
