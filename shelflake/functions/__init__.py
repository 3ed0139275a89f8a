"""Column expressions: text helpers, card-field cleaning and run-id parsing."""
