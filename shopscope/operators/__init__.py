"""DataFrame operators: cleaning, features, profiling, validation, analysis, reports."""
