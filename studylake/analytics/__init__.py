"""Reports on stored studies: the five core analytics, the dashboard, and detailed breakdowns."""
