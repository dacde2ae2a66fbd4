"""DataFrame operators for preprocessing, profiling, scoring, evaluation and explainability."""
