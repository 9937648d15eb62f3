"""Multi-stage jobs: the scheduled refresh, SQL access and incrementally maintained tables."""
