"""Raw-to-bronze jobs: a synthetic year, delivery dates, product ids and three split tables."""
