"""Defaults shared by the jobs.

Values here are parameters of the recommender's data model: genre
vocabulary, feature windows, smoothing prior and serving constants.
"""

from __future__ import annotations

from datetime import datetime, timezone

UTC = timezone.utc

# Default run time for point-in-time jobs: the end of the logged span.
DEFAULT_AS_OF = datetime(2025, 3, 31, 0, 0, 0, tzinfo=UTC)

# The ten genres, in the order the retrieval towers encode them.
GENRES = (
    "action", "comedy", "drama", "docu", "sports",
    "music", "kids", "horror", "reality", "news",
)

# Funnel event types, matched exactly (case-sensitive).
IMPRESSION = "impression"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
FUNNEL_TYPES = (IMPRESSION, CLICK, ADD_TO_CART, PURCHASE)

# Feature windows of the hourly snapshot, in hours.
SNAPSHOT_WINDOWS = {"1h": 1, "1d": 24, "7d": 168}

# Smoothing prior: one success per twenty trials.
PRIOR_SUCCESSES = 1.0
PRIOR_TRIALS = 20.0

# Serving constants.
COLD_START_IMPRESSIONS = 5
CANDIDATE_POOL = 200
BLEND_SUPPLEMENT = 50
DEFAULT_K = 10
MAX_K = 50
FATIGUE_BASE = 0.6
COLD_POPULARITY_BOOST = 0.0002
RECENT_ITEMS = 50
PAIR_TTL_HOURS = 6
USER_IDLE_DAYS = 30
PUBLISHED_TTL_DAYS = 3
RETENTION_DAYS = 30

# Training constants.
VALID_FRACTION = 0.2
NDCG_K = 10
PROPENSITY_FLOOR = 0.05
RECALL_KS = (50, 100, 200)
TOWER_TEMPERATURE = 0.1
TOWER_BATCH = 512
TOWER_EPOCHS = 40
TOWER_LEARNING_RATE = 0.001
TOWER_CATEGORY_DIM = 8
TOWER_HIDDEN = 64
TOWER_OUTPUT = 32

# Audit constants.
AUDIT_FATIGUE_DECAY = 0.55
AUDIT_FATIGUE_TOLERANCE = 0.12
AUDIT_FATIGUE_MIN_IMPRESSIONS = 5000
AUDIT_POSITION_RATIO = 1.8
AUDIT_DIURNAL_RATIO = 2.0
