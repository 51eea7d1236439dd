"""Query plans over trip DataFrames: staged models, facts, reports and analytical questions."""
