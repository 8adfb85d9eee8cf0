"""Customer analytics: value, cohorts, identity resolution and behaviour prediction."""
