"""Named analyses and jobs; each public function takes (spark, data_dir) or DataFrames."""
