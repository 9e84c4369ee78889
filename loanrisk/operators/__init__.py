"""DataFrame operators: validation, encoding, labels, joins, the exact split,
the model, metrics, scorecards, profiles, de-duplication, sketches and
incremental merges.  Each takes and returns DataFrames and adds no Python
to the row path."""
