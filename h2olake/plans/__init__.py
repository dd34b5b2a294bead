"""Jobs over an input folder: each takes a Spark session and the folder, returns a DataFrame."""
