"""Sales reports, customer listings and chart data from the gold star schema."""
