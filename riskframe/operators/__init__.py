"""DataFrame operators: store filters and reports, aggregates, evaluation, quality reports, models, text."""
