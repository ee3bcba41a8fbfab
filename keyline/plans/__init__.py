"""Jobs over a landing folder, each returning a DataFrame."""
