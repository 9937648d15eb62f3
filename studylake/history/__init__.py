"""Study version history: lookups, validity periods and change detection."""
