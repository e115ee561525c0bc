"""Rating, prediction and data repair models fitted to or inferred from the match data."""
