"""Statistical models trained with Spark on transactions and scores."""
