"""Jobs: each public function of (spark, data_dir) reads the tables it needs and returns its result."""
