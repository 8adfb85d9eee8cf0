"""Apply change feeds to stored tables incrementally, without a full reload."""
