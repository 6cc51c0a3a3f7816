"""Known values of the product's categorical columns. Other values can occur, and comparisons use exact matching."""

ROLES = ("manager", "reportee")

VISIBILITIES = ("shared", "manager_private")
ENTRY_STATUSES = ("draft", "pending_approval", "published")

REACTIONS = ("thumbs_up", "heart", "tada", "eyes")

REQUEST_TYPES = ("bug", "feature", "support")

# Available plans, ordered from lowest to highest tier.
PLANS = ("free", "pro", "pro_plus")
DEFAULT_PLAN = "free"
PAID_PLANS = ("pro", "pro_plus")

# Valid subscription statuses, and the subset that marks a subscription as ended.
SUBSCRIPTION_STATUSES = ("active", "canceled", "past_due", "expired", "complimentary")
ENDED_STATUSES = ("canceled", "expired")
