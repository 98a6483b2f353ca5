"""Predictive models trained on the listings. Training and scoring both run as Spark jobs over the full table."""
