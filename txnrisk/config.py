"""Default parameters of the risk jobs, in one place.

Every operator takes its thresholds as keyword arguments whose defaults come
from here, so a deployment can tune them without touching the operators.
"""

from dataclasses import dataclass, field

# User agent of the scripted client that the rules treat as a bot.
BOT_USER_AGENTS = ("python-requests/2.26.0",)

# Spellings of merchant countries, after trim and upper-case, and their canonical code.
COUNTRY_SPELLINGS = {
    "USA": "USA", "US": "USA", "UNITED STATES": "USA", "U.S.A": "USA",
    "UK": "UK", "GB": "UK", "UNITED KINGDOM": "UK",
    "IND": "IND", "IN": "IND", "INDIA": "IND",
    "CAN": "CAN", "CA": "CAN", "CANADA": "CAN",
    "RU": "RU", "RUS": "RU", "RUSSIA": "RU",
    "CH": "CH", "CHE": "CH", "SWITZERLAND": "CH",
}

# Canonical countries the rules treat as high risk.
HIGH_RISK_COUNTRIES = ("RU", "CH")

# Placeholder words that clean to NULL: emails compare after lower-casing,
# phones compare exactly as written.
EMAIL_SENTINELS = ("n/a", "null", "none")
PHONE_SENTINELS = ("n/a", "null")

# Baseline rule decisions, strongest first.
DECISION_BLOCK = "DEFCON 1: CRITICAL BLOCK"
DECISION_OTP = "DEFCON 2: REQUIRE OTP"
DECISION_REVIEW = "DEFCON 3: MANUAL REVIEW"
DECISION_CLEAR = "DEFCON 4: CLEAR"

# Layouts of event time, tried in this order.
EVENT_TIME_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "dd-MMM-yyyy hh:mm a",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
)
STAMP_LAYOUT = "yyyy-MM-dd HH:mm:ss"

# Phrases of the risk explanation, in the order they are listed.
REASON_PHRASES = (
    ("stat_is_iso_anomaly", "Unsupervised anomaly (Isolation Forest)"),
    ("stat_is_velocity_anomaly", "High velocity (5+ txns/hour)"),
    ("stat_is_fraud_ring", "Shared device/IP (ring)"),
    ("stat_is_poisson_anomaly", "Improbable burst (Poisson)"),
    ("stat_is_maha_anomaly", "Multivariate outlier (Mahalanobis)"),
    ("stat_is_zscore_anomaly", "Amount far from norm (Z-score)"),
    ("stat_is_mad_anomaly", "Robust outlier (MAD)"),
    ("stat_is_structuring", "Structuring amount"),
    ("stat_is_odd_hour", "Unusual hour"),
    ("stat_is_benford_anomaly", "Benford violation"),
    ("stat_is_iqr_anomaly", "Spend outlier (IQR)"),
    ("stat_is_high_entropy", "High behavior randomness"),
    ("stat_is_rare_behavior_path", "Rare merchant transition"),
)
NO_SIGNAL_REASON = "No strong signals"


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree training options."""

    model_name: str = "fraud_gbt_daily"
    max_trees: int = 150
    learning_rate: float = 0.1
    max_depth: int = 6
    row_subsample: float = 0.8
    feature_subsample: float = 0.8
    validation_fraction: float = 0.2
    validation_tol: float = 1e-4
    max_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class RiskConfig:
    """Thresholds of the rules, detectors and decisions."""

    holdout_days: int = 15
    fresh_account_minutes: int = 4320
    bin_attack_max_amount: float = 5.0
    review_amount: float = 2500.0
    midnight_hours: tuple = (0, 5)
    zscore_limit: float = 3.0
    mad_limit: float = 3.5
    top_percentile: float = 0.98
    burst_count: int = 5
    poisson_alpha: float = 0.01
    odd_hour_max: int = 5
    odd_hour_deviation: float = 2.0
    maha_quantile: float = 0.99
    entropy_quantile: float = 0.95
    rare_path_count: int = 5
    benford_ratio: float = 0.5
    ring_size: int = 8
    iso_trees: int = 200
    iso_sample: int = 256
    iso_seed: int = 42
    iso_threshold: float = 0.5
    ai_block: float = 0.75
    composite_block: float = 75.0
    composite_otp: float = 45.0
    ai_otp_quantile: float = 0.80
    signals_otp: int = 2
    score_levels: tuple = (0.80, 0.85, 0.90, 0.93, 0.95, 0.97, 0.99)
    sweep_levels: tuple = (0.85, 0.90, 0.93, 0.95, 0.97)
    model: ModelParams = field(default_factory=ModelParams)


DEFAULTS = RiskConfig()
