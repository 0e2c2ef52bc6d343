"""Reports on the weekly shares and ranks: over time, across regions and by geography."""
