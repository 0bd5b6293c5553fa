"""Coverage states and monthly policy features for lapse analysis."""
