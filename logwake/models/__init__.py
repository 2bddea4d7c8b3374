"""Models trained on the request table. Fitting is eager and triggers Spark jobs at call time."""
