"""Linear trend forecasts of monthly sales and demand."""
