"""Model evaluation: error reports, validation strategies, regression diagnostics and uncertainty estimates."""
