"""State dictionary maintenance: evaluate matches, find coverage gaps, and apply updates."""
