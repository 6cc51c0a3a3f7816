"""Business metrics, each defined once and queryable by any dimension and time grain."""
