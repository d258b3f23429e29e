"""Business constants shared by the jobs.

These values define what the KPI table, the cleaning rules and the risk tiers
mean; every operator takes them as arguments with these as defaults.
"""

from __future__ import annotations

import datetime as dt

# The usual as-of date of the landed tables (the day before the load day).
DEFAULT_AS_OF = dt.date(2025, 6, 30)

# Window of the "recent tickets" KPI, in days, boundary included.
RECENT_DAYS = 30

# Recency reported when a customer has no usage or no ticket at all.
MISSING_RECENCY_DAYS = 9999

# Plan cleaning: lower-cased, trimmed raw text -> cleaned plan.
PLAN_SYNONYMS = {
    "basic": ("basic", "básico"),
    "pro": ("pro", "proo"),
    "enterprise": ("enterprise",),
}
PLAN_DEFAULT = "undefined"

# Ticket type cleaning: lower-cased, trimmed raw text -> cleaned type.
# Unaccented "duvida" is not a synonym and stays "other".
TICKET_TYPE_SYNONYMS = {
    "bug": ("bug crítico", "bug critico", "bug"),
    "question": ("dúvida",),
    "feature_request": ("solicitação feature", "solicitação"),
}
TICKET_TYPE_DEFAULT = "other"

# Revenue text: currency prefix removed, decimal comma turned into a point.
CURRENCY_SYMBOL = "R$ "
MRR_SENTINEL = "Inválido"

# Priority written when the raw ticket has none.
PRIORITY_DEFAULT = "Não Definida"
CRITICAL_TYPE = "bug"
CRITICAL_PRIORITY = "Alta"

# Pattern of real customer ids in the usage log (SQL LIKE, "_" is a wildcard).
CUSTOMER_ID_PATTERN = "cli_%"

# Feature names that mark use of the invoicing features (LIKE, case-sensitive).
FINANCIAL_FEATURE_PATTERNS = ("%financeiro%", "%nfe%")

# The four product features of the usage log.
PRODUCT_FEATURES = (
    "feature_A_financeiro",
    "feature_B_relatorios",
    "feature_C_nfe",
    "feature_D_usuarios",
)

# The ten model features, in the order the model takes them.
MODEL_FEATURES = (
    "mrr",
    "customer_tenure_days",
    "total_tickets",
    "total_critical_tickets",
    "tickets_last_30d",
    "total_logins",
    "total_minutes",
    "avg_session_minutes",
    "distinct_features_used",
    "days_since_last_login",
)
DOUBLE_FEATURES = ("mrr", "avg_session_minutes")

# What the what-if form shows before anything is entered: its default customer.
FORM_DEFAULTS = {
    "mrr": 500,
    "customer_tenure_days": 365,
    "total_tickets": 10,
    "total_critical_tickets": 1,
    "tickets_last_30d": 2,
    "total_logins": 150,
    "total_minutes": 5000,
    "avg_session_minutes": 30,
    "distinct_features_used": 5,
    "days_since_last_login": 7,
}
LABEL = "churn_status"

# Risk tiers: probability cut-offs and the action recommended for each.
HIGH_RISK_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.3
RISK_ACTIONS = {
    "high": "immediate_csm_contact",
    "medium": "monitor_nps_and_check_in",
    "low": "standard_engagement_and_upsell",
}

# Boosted-tree settings of the churn model.
GBT_PARAMS = {
    "maxIter": 100,
    "stepSize": 0.04,
    "seed": 90,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "maxBins": 255,
}
TEST_SIZE = 0.2
SPLIT_SEED = 42
