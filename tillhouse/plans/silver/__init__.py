"""Bronze-to-silver cleaning: drop incomplete rows and cast ids to integers."""
