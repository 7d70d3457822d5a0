"""Fixed settings of the review-to-recommendation workload.

Values here are part of the observable behaviour (weights, thresholds, the
model's feature order) and are kept together so that a job can be re-run with
other settings by passing different arguments.
"""

from __future__ import annotations

# Exact cell values that exported CSV text uses for "missing".
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Effect weights used when turning a mention into a weighted score.
EFFECT_WEIGHTS = {"helped": 1.0, "worsened": -1.5, "target_only": 0.3}

# Cosine similarity a review vector needs to reach a concern prototype.
SEMANTIC_THRESHOLD = 0.40

# Tokens kept on each side of a matched phrase for effect and area detection.
CONTEXT_WINDOW = 6

# The ranker's input features, in model order.
MODEL_FEATURES = (
    "mean_weighted_score",
    "mean_rating",
    "log_review_count",
    "sqrt_review_count",
    "helped_ratio",
    "worsened_ratio",
    "net_effect_ratio",
    "mean_confidence",
    "review_count_bonus",
    "rating_x_helped",
    "rating_x_net",
    "confidence_x_score",
    "helped_x_confidence",
    "score_x_log_reviews",
    "helped_sq",
    "worsened_sq",
    "concern_enc",
    "skin_type_enc",
    "primary_category_enc",
    "secondary_category_enc",
)
CATEGORICAL_FEATURES = MODEL_FEATURES[16:]

# Blend used by the serving path: model, semantic and review-volume weights.
SERVED_WEIGHTS = {"model": 0.8159, "semantic": 0.1261, "reviews": 0.15}
# Blend used when no concern centroids are available.
FALLBACK_WEIGHTS = {"model": 0.85, "reviews": 0.15}
# Tuned ensemble weights over group-normalised aggregate, model, semantic scores.
ENSEMBLE_WEIGHTS = {"aggregate": 0.0581, "model": 0.8159, "semantic": 0.1261}

# A candidate needs at least this many mentions to be recommended.
MIN_REVIEWS = 3
DEFAULT_TOP_N = 5
MAX_TOP_N = 20
# Added to a min-max range so that a constant group normalises to 0.
NORM_EPS = 1e-9

# Relevance gains per label for ranking objectives (2**label - 1).
LABEL_GAINS = (0.0, 1.0, 3.0, 7.0)

SEED = 42
N_FOLDS = 5
