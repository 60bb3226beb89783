"""Jobs that build the gold star schema, merge batches into it and publish it to consumers."""
