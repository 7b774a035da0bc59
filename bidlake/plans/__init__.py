"""Table specs and the lazy transformations that turn raw rows into clean records."""
