"""End-to-end report builds for one or many reporting dates."""
