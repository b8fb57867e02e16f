"""Matrix operations on a single batch of records, called by the operators inside Spark tasks."""
